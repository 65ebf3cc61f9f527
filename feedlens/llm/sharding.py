"""Shards of equal size by histogram sort.

Rows are ordered by a key made of the text's hash and the id's hash, so equal
texts lie side by side and any group, however large, can still be divided.
Splitters are found by counting: every pass counts the exact bytes and rows
between candidate keys over all partitions, and places new candidates where a
wanted boundary lies.  A boundary is settled once its byte count is within
tolerance, or no other row is left to choose.  Then the rows are exchanged
once, straight to their final place.

Only counts per candidate reach the driver, a number that depends on the
shards and tasks and not on the rows.

Defined results for odd input: a null text counts as empty; rows with one id
and different texts are placed separately; rows equal in id and text stay in
one shard; shards may be empty when there are fewer rows than shards; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import scratch_path

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_OVERHEAD = 16
#: Largest accepted error of a boundary, as a share of a shard.
TOLERANCE = 0.001
#: Candidates per unsettled boundary and pass.
PROBES = 16
_DIGITS = 32
_TOP = 1 << 4 * _DIGITS


class Splitters(NamedTuple):
    """Ascending keys; range i holds the rows from key i-1 up to before key i."""

    keys: list[str]
    rows_below: list[int]


class _Gap(NamedTuple):
    """A stretch between neighbouring candidates that holds rows."""

    first: int
    last: int
    bytes_below: int
    bytes: int
    rows_below: int
    rows: int


def order_key(id_col: Column, text: Column) -> Column:
    """32 hexadecimal digits: text hash, then id hash."""
    digits = lambda h: F.lpad(F.hex(h), _DIGITS // 2, "0")
    return F.concat(digits(F.xxhash64(text)), digits(F.xxhash64(F.lit(1), id_col)))


def _count(keyed: DataFrame, candidates: list[int]) -> list[_Gap]:
    """Exact bytes, rows and outermost keys between ascending candidate keys."""
    shipped = keyed.sparkSession.sparkContext.broadcast(np.array([f"{c:032X}" for c in candidates], "S32"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch["key"].to_pylist(), "S32")
            gap = np.searchsorted(shipped.value, keys, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(gap, pa.int64()), batch["key"], batch["size"]], ["gap", "key", "size"])

    placed = keyed.mapInArrow(place, "gap long, key string, size long").groupBy("gap")
    found = placed.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).collect()
    gaps, bytes_below, rows_below = [], 0, 0
    for _, first, last, size, rows in sorted(found):
        gaps.append(_Gap(int(first, 16), int(last, 16), bytes_below, size, rows_below, rows))
        bytes_below, rows_below = bytes_below + size, rows_below + rows
    return gaps


def find_splitters(keyed: DataFrame, ranges: int, tolerance_bytes: float) -> Splitters:
    """Keys that cut ``keyed`` (key, size) into ``ranges`` parts of equal bytes."""
    candidates = [_TOP * i // (PROBES * ranges) for i in range(1, PROBES * ranges)]
    gaps = _count(keyed, candidates)
    if not gaps:
        return Splitters([f"{_TOP - 1:032X}"] * (ranges - 1), [0] * (ranges - 1))
    total = gaps[-1].bytes_below + gaps[-1].bytes
    wanted = {i: total * i / ranges for i in range(1, ranges)}
    settled: dict[int, tuple[int, int]] = {}
    while True:
        refine: set[int] = set()
        for i in wanted.keys() - settled.keys():
            gap = next(g for g in gaps if g.bytes_below + g.bytes >= wanted[i])
            before, after = wanted[i] - gap.bytes_below, gap.bytes_below + gap.bytes - wanted[i]
            if min(before, after) <= tolerance_bytes or gap.first == gap.last:
                settled[i] = (gap.first, gap.rows_below) if before <= after else (gap.last + 1, gap.rows_below + gap.rows)
            else:
                width = gap.last - gap.first
                refine.update({gap.first, gap.last + 1} | {gap.first + 1 + width * k // PROBES for k in range(PROBES)})
        if not refine:
            break
        gaps = _count(keyed, sorted(refine))
    ordered = [settled[i] for i in sorted(settled)]
    return Splitters([f"{key:032X}" for key, _ in ordered], [rows for _, rows in ordered])


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` (doc_id, text) with ``size``, ``shard`` and ``slot``, its place in the shard.

    Every shard is exchanged as several ranges, so no task holds a whole shard
    when there are more tasks than shards.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
        order_key(F.col("doc_id"), F.col("text")).alias("key"),
    )
    folder = scratch_path(spark, "shard-keys")
    rows.select("key", "size").write.parquet(folder)
    keyed = spark.read.parquet(folder)
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    splitters = find_splitters(keyed, shards * per_shard, tolerance * total / shards)
    starts = [0, *splitters.rows_below]
    shipped = spark.sparkContext.broadcast(np.array(splitters.keys, "S32"))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shipped.value, keys.to_numpy().astype("S32"), side="right").astype(np.int32))

    within = F.row_number().over(Window.partitionBy("range").orderBy("key")).cast("long") - 1
    # Rows of the shard that lie in its earlier ranges.
    before = F.array(*(F.lit(starts[i] - starts[i - i % per_shard]).cast("long") for i in range(len(starts))))
    return (
        rows.withColumn("range", range_of("key"))
        .withColumn("slot", within + F.get(before, F.col("range")))
        .withColumn("shard", F.floor(F.col("range") / per_shard).cast("int"))
        .select("doc_id", "text", "size", "shard", "slot")
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document of the store, equal in bytes."""
    return shard_documents(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id",
        "size",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
