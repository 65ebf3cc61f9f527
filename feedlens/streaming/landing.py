"""Structured Streaming jobs over landed feedback lines.

The landing area is read with the file source and a fixed schema.  Every
query keeps its progress (and state) in a checkpoint folder below the
cluster's shared checkpoint directory and writes to an exactly-once file
sink, so a stop and restart neither loses nor repeats rows.

* :func:`enrichment_stream` - mask, clean and label every line (no de-dup)
* :func:`dedup_stream`      - drop re-sent ids within a horizon of arrival
                              time, keeping per-id state only that long

Daily counts and alerts are in :mod:`feedlens.streaming.daily_counts`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.ratings import parse_rating
from feedlens.functions.timestamps import parse_event_time
from feedlens.operators.preprocess import enrich_rows, mask_and_measure
from feedlens.sources.ingest import parsed_once
from feedlens.schema import RAW_EXPORT_SCHEMA

ENRICHED_COLUMNS = [
    "ingest_seq",
    "feedback_id",
    "received_at",
    "created_at",
    "feedback_date",
    "feedback_month",
    "channel",
    "plan",
    "region",
    "customer_segment",
    "rating",
    "nps_group",
    "text",
    "clean_text",
    "word_count",
]


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob (the source lists folders or globs)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_landing(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed export lines as a stream, with the fixed landed-export schema."""
    reader = spark.readStream.schema(RAW_EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.format(fmt).load(source_path(spark, path))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with event time and rating parsed (other columns kept)."""
    return lines.withColumn("created_at", parsed_once(parse_event_time("created_at"))).withColumn(
        "rating", parse_rating("rating")
    )


def enrich(lines: DataFrame, min_words: int = 2) -> DataFrame:
    """Per-row cleaning of landed lines: the batch rules without de-duplication."""
    rows = mask_and_measure(typed_lines(lines)).filter(
        F.col("created_at").isNotNull() & (F.col("word_count") >= min_words)
    )
    return enrich_rows(rows).select(*ENRICHED_COLUMNS)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", once: bool = True, fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start(sink)


def enrichment_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the enrichment stream; rows are appended to the Parquet ``sink``.

    Started again with the same folders, it goes on where it was stopped.
    """
    lines = read_landing(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(enrich(lines), sink, checkpoint, once=once)


# --------------------------------------------------------------- de-dup

DEDUP_SCHEMA = "ingest_seq long, feedback_id string, received_at timestamp"

#: Groups that ids are dealt to; any number gives the same result.
ID_GROUPS = 1024


def _dedup_state(horizon_us: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = dict(zip(*state.get)) if state.exists else {}
        rows = pd.concat(list(batches), ignore_index=True).sort_values("ingest_seq")
        arrived = rows["received_at"].to_numpy("datetime64[ns]").astype("int64") // 1000
        keep = []
        for feedback_id, t in zip(rows["feedback_id"].tolist(), arrived.tolist()):
            emitted = last.get(feedback_id)
            keep.append(emitted is None or t - emitted > horizon_us)
            if keep[-1]:
                last[feedback_id] = t
        # An id is forgotten once the watermark has passed its last emission + horizon.
        expiry = lambda t: t // 1000 + horizon_us // 1000 + 1
        watermark = state.getCurrentWatermarkMs()
        last = {feedback_id: t for feedback_id, t in last.items() if expiry(t) >= watermark}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp(expiry(max(last.values())))
        elif state.exists:
            state.remove()
        out = rows.loc[keep, ["ingest_seq", "feedback_id", "received_at"]]
        if len(out):
            yield out

    return run


def dedup(lines: DataFrame, horizon: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Emit a line unless its id was emitted within ``horizon`` of arrival time.

    The state of an id is the arrival time of its last emitted line.  Ids are
    kept in groups, since a call per id costs far more than its rule.  A
    group forgets expired ids whenever it gets lines, and is dropped by an
    event-time timeout once the watermark on ``received_at`` has moved past all
    of them, so state stays bounded by the ids seen within two horizons.
    """
    horizon_us = int(horizon.total_seconds() * 1_000_000)
    delay = f"{int(horizon.total_seconds())} seconds"
    group = F.pmod(F.xxhash64("feedback_id"), F.lit(ID_GROUPS)).alias("id_group")
    keyed = lines.select("ingest_seq", "feedback_id", "received_at", group).withWatermark("received_at", delay)
    return keyed.groupBy("id_group").applyInPandasWithState(
        _dedup_state(horizon_us),
        outputStructType=DEDUP_SCHEMA,
        stateStructType="ids array<string>, last array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )


def dedup_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True,
                 horizon: dt.timedelta = dt.timedelta(days=7)) -> StreamingQuery:
    return _start(dedup(read_landing(spark, landing), horizon), sink, checkpoint, once=once)
