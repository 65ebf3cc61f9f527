"""Mapping of the three feedback sources onto canonical feedback rows.

* exports  - landed export lines (text event times, text ratings)
* reviews  - marketplace review dump (epoch times, no ids, no dimensions)
* tweets   - support tweets, only inbound messages to chosen operators

Each mapping is a projection with column expressions (no UDF); the review
epoch unit needs one scalar aggregate (the maximum timestamp), which is the
only extra pass.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlens.functions.ratings import parse_rating
from feedlens.functions.timestamps import epoch_to_timestamp, parse_event_time, parse_tweet_time
from feedlens.schema import CANONICAL_COLUMNS, RAW_EXPORT_SCHEMA, TWEET_SCHEMA
from feedlens.sources.files import (
    apply_column_map,
    read_landed,
    require_columns,
    with_default_dimensions,
)

EXPORT_COLUMNS = ["ingest_seq"] + CANONICAL_COLUMNS

# Operator accounts whose inbound tweets count as feedback by default.
OPERATOR_HANDLES = ["VoltaMobil", "NordLinkHelp", "SkyTelCare", "FunkwerkSupport", "ParsecTelecom"]

# Epoch values above this are milliseconds, below seconds (year ~5138 in s).
EPOCH_MS_THRESHOLD = 100_000_000_000


def map_exports(raw: DataFrame, limit: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical rows of landed export lines, one per line, keyed by ingest_seq.

    created_at becomes a UTC timestamp (NULL when unparseable) and rating a
    double (NULL for blank or junk).  ``limit`` keeps the earliest landed
    lines only (a bounded top-k by ingest_seq).  Columns named in ``keep`` come
    first, as they are.
    """
    src = raw
    if limit is not None:
        src = src.orderBy("ingest_seq").limit(limit)
    return src.select(
        *keep,
        "ingest_seq",
        "feedback_id",
        parsed_once(parse_event_time("created_at")).alias("created_at"),
        "channel",
        "plan",
        "region",
        "customer_segment",
        parse_rating(F.col("rating").cast("string")).alias("rating"),
        "text",
    )


def parsed_once(value: F.Column) -> F.Column:
    """Emit a costly per-row value through a one-element generator.

    A filter on the result (e.g. ``created_at IS NOT NULL``) then stays above
    the generator instead of being pushed below the projection with the
    whole parsing expression copied into it.
    """
    return F.explode_outer(F.array(value))


def read_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    column_map: Mapping[str, str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Read export files and map them onto canonical columns.

    The files are read with the landed-export schema; ``column_map`` renames
    source columns first.  Sources without ``created_at`` or ``text`` after
    mapping are rejected, naming missing and available columns.  Files that
    carry no ``ingest_seq`` get one from the scan order.
    """
    df = apply_column_map(read_landed(spark, paths, RAW_EXPORT_SCHEMA, fmt), column_map)
    df = require_columns(df)
    df = require_columns(df, ["feedback_id"])
    if "ingest_seq" not in df.columns:
        df = df.withColumn("ingest_seq", F.monotonically_increasing_id())
    df = with_default_dimensions(df)
    return map_exports(df)


def read_source(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema,
    column_map: Mapping[str, str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Generic file source: read, rename, check required columns, fill defaults."""
    df = apply_column_map(read_landed(spark, paths, schema, fmt), column_map)
    df = require_columns(df)
    return with_default_dimensions(df)


def to_canonical(df: DataFrame, unit: str | None = None, id_prefix: str = "FB") -> DataFrame:
    """Any mapped source frame onto the eight canonical columns.

    * ``feedback_id`` is kept (as text) or, when absent, derived by
      :func:`row_identity` (stable across reruns);
    * a numeric ``created_at`` is an epoch in one unit for the whole input
      (``unit`` or decided from its maximum), a text one is parsed in the
      accepted forms, a timestamp is kept;
    * ``rating`` becomes a number (junk to NULL), absent dimensions become
      ``'unknown'`` and an absent rating NULL.
    """
    out = with_default_dimensions(require_columns(df))
    if "feedback_id" not in out.columns:
        keyed = row_identity(out)
        out = keyed.withColumn("feedback_id", F.concat(F.lit(id_prefix), F.col("_row_key"))).drop("_row_key")
    created = dict(out.dtypes)["created_at"]
    if created in ("bigint", "int", "double", "float", "decimal", "smallint") or created.startswith("decimal"):
        unit = unit or epoch_unit(out, "created_at")
        ts = epoch_to_timestamp("created_at", unit)
    elif created.startswith("timestamp"):
        ts = F.col("created_at")
    else:
        ts = parse_event_time(F.col("created_at").cast("string"))
    rating = dict(out.dtypes)["rating"]
    rating_col = (
        F.col("rating").cast("double")
        if rating in ("double", "float", "int", "bigint", "smallint")
        else parse_rating(F.col("rating").cast("string"))
    )
    return out.select(
        F.col("feedback_id").cast("string").alias("feedback_id"),
        parsed_once(ts).alias("created_at"),
        "channel",
        "plan",
        "region",
        "customer_segment",
        rating_col.alias("rating"),
        F.col("text").cast("string").alias("text"),
    )


def load_source(
    spark: SparkSession,
    source: str,
    path: str | Sequence[str],
    schema=None,
    column_map: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Canonical rows from a named source kind.

    ``source`` is ``'file'`` (CSV or JSON lines by suffix, gzip included,
    read with ``schema``), ``'csv'``, ``'json'`` or ``'parquet'`` (a stored
    table).  ``limit`` keeps the first lines of the input only.
    """
    if not path:
        raise ValueError("a path is needed for a file or table source")
    if source in ("file", "csv", "json"):
        if schema is None:
            raise ValueError("file sources are read with an explicit schema")
        fmt = None if source == "file" else source
        df = read_landed(spark, path, schema, fmt)
    elif source == "parquet":
        df = spark.read.parquet(*([path] if isinstance(path, str) else list(path)))
    else:
        raise ValueError(f"unknown source kind {source!r}; use file, csv, json or parquet")
    df = apply_column_map(df, column_map)
    if limit is not None:
        df = first_lines(df, limit)
    return to_canonical(df)


def first_lines(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of a file scan in file order (a bounded top-k).

    Ordered by file and row index where the format has one, otherwise by the
    scan position.
    """
    meta = F.col("_metadata")
    try:
        keyed = df.withColumn("_f", meta.getField("file_path")).withColumn(
            "_i", meta.getField("row_index")
        )
        keyed.schema  # analysis fails here for sources without a row index
    except AnalysisException:
        keyed = df.withColumn("_f", F.lit("")).withColumn("_i", F.monotonically_increasing_id())
    return keyed.orderBy("_f", "_i").limit(n).drop("_f", "_i")


def epoch_unit(df: DataFrame, column: str = "timestamp") -> str:
    """'ms' if the largest value of ``column`` exceeds 1e11, else 's'.

    One decision for the whole input, from one scalar aggregate.
    """
    top = df.agg(F.max(column)).collect()[0][0]
    return "ms" if top is not None and top > EPOCH_MS_THRESHOLD else "s"


def row_identity(df: DataFrame) -> DataFrame:
    """Add ``_row_key``: a rerun-stable, unique key for each input line.

    For Parquet inputs the key is the file path hash plus the row index inside
    the file.  Elsewhere (JSON lines, CSV, frames in memory) it is a digest of
    the row's values plus a number that tells verbatim repeats apart.  Neither
    depends on how the scan is split into tasks.
    """
    meta = F.col("_metadata")
    file_hash = F.lpad(F.hex(F.xxhash64(meta.getField("file_path"))), 16, "0")
    try:
        keyed = df.withColumn("_row_key", F.concat(file_hash, F.lit("-"), meta.getField("row_index").cast("string")))
        keyed.schema  # analysis fails here for sources without a row index
        return keyed
    except AnalysisException:
        return _keyed_by_content(df)


def _keyed_by_content(df: DataFrame) -> DataFrame:
    """``df`` with ``_row_key`` from the values alone.

    Repeats are counted, which combines them before the shuffle, and laid out
    again in blocks, so no array grows with their number.
    """
    block = 10_000
    # to_json leaves out NULL fields but keeps the names of the others.
    digest = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(block))))
    upto = F.least(F.col("_from") + block, F.col("_n")) - 1
    numbered = blocks.withColumn("_number", F.explode(F.sequence("_from", upto)))
    return numbered.select(*df.columns, F.concat_ws("-", digest, F.col("_number").cast("string")).alias("_row_key"))


def map_reviews(reviews: DataFrame, unit: str | None = None, id_prefix: str = "RV") -> DataFrame:
    """Canonical rows of the review dump, one per line (repeats included).

    ``unit`` ('ms' or 's') may be given to skip the maximum scan (required for
    streams); otherwise it is decided from the largest timestamp.  Review
    lines carry no id, so ``feedback_id`` is derived by :func:`row_identity`:
    unique and equal on reruns over the same files.
    """
    if unit is None:
        unit = epoch_unit(reviews)
    keyed = row_identity(reviews) if "_row_key" not in reviews.columns else reviews
    return keyed.select(
        F.concat(F.lit(id_prefix), keyed["_row_key"]).alias("feedback_id"),
        epoch_to_timestamp("timestamp", unit).alias("created_at"),
        F.lit("unknown").alias("channel"),
        F.lit("unknown").alias("plan"),
        F.lit("unknown").alias("region"),
        F.lit("unknown").alias("customer_segment"),
        F.col("rating").cast("double").alias("rating"),
        F.col("text"),
    )


def brand_pattern(handles: Sequence[str]) -> str:
    """Case-insensitive '@handle' not followed by a letter, digit or underscore."""
    alts = "|".join(re.escape(h) for h in handles)
    return rf"(?iU)@(?:{alts})(?![\p{{L}}\p{{N}}_])"


def map_tweets(tweets: DataFrame, brands: Sequence[str] | None = None) -> DataFrame:
    """Canonical rows of inbound tweets addressed to the chosen operators."""
    handles = list(brands) if brands else OPERATOR_HANDLES
    kept = tweets.filter(
        (F.col("inbound") == F.lit(True)) & F.col("text").rlike(brand_pattern(handles))
    )
    return kept.select(
        F.col("tweet_id").cast("string").alias("feedback_id"),
        parse_tweet_time("created_at").alias("created_at"),
        F.lit("unknown").alias("channel"),
        F.lit("unknown").alias("plan"),
        F.lit("unknown").alias("region"),
        F.lit("unknown").alias("customer_segment"),
        F.lit(None).cast("double").alias("rating"),
        F.col("text"),
    )


def read_tweets_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a tweet CSV export with ids kept as text."""
    return read_landed(spark, paths, TWEET_SCHEMA, "csv")


def unify_sources(exports: DataFrame, reviews: DataFrame, tweets: DataFrame) -> DataFrame:
    """Stack canonical rows of all sources, tagged by source; nothing merged."""
    parts = [
        exports.select(*CANONICAL_COLUMNS).withColumn("source", F.lit("exports")),
        reviews.select(*CANONICAL_COLUMNS).withColumn("source", F.lit("reviews")),
        tweets.select(*CANONICAL_COLUMNS).withColumn("source", F.lit("tweets")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", *CANONICAL_COLUMNS)


def write_canonical(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a canonical table as Parquet (optionally partitioned, e.g. by source)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
