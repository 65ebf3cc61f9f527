"""Daily counts of landed feedback and the complaint spikes in them, as streams.

A day is open while lines that count towards it may still arrive.  A timer per
(day, region) emits its counts when the day closes.  Landed files may stray
from the order of arrival: a line that counts but lands after its day has
closed isn't lost, the stream emits the corrected counts.  Counts only grow,
so the highest row of a day is the valid one.

The state keeps one small row per (day, region).  At the end of an input the
days still open are read from there, not counted again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedlens.operators import anomalies
from feedlens.operators.preprocess import normalise_dimension
from feedlens.plans.tables import AppendLog
from feedlens.streaming.landing import read_landing, typed_lines

DAY = ["feedback_date", "region"]
COUNTS_SCHEMA = "feedback_date date, region string, feedback_count long, complaints long"
COUNT_COLUMNS = [*DAY, "feedback_count", "complaints"]
LATENESS = dt.timedelta(days=2)

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counted_lines(lines: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Lines that count: a readable event time, and arrival within the allowance.

    A line counts when ``received_at <= end of its UTC event day + lateness``.
    That depends on the line alone, so counts don't depend on how lines are
    cut into portions.
    """
    typed = typed_lines(lines).filter(F.col("created_at").isNotNull())
    day = F.to_date("created_at")
    allowance = F.make_dt_interval(secs=F.lit(lateness.total_seconds()))
    return (
        typed.withColumn("closes_at", F.to_timestamp(F.date_add(day, 1)) + allowance)
        .filter(F.col("received_at") <= F.col("closes_at"))
        .select(
            day.alias("feedback_date"),
            normalise_dimension("region").alias("region"),
            F.unix_millis("closes_at").alias("closes_at"),
            F.coalesce(F.col("rating") <= 2, F.lit(False)).alias("is_low"),
        )
    )


class DayCounter(StatefulProcessor):
    """Counts of one (day, region): emitted when the day closes, and again when corrected."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._counts = handle.getValueState("counts", "feedback_count long, complaints long, is_closed boolean")

    def _current(self, key) -> pd.DataFrame:
        feedback, complaints, _ = self._counts.get()
        return pd.DataFrame([(*key, feedback, complaints)], columns=COUNT_COLUMNS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        is_new = not self._counts.exists()
        feedback, complaints, is_closed = (0, 0, False) if is_new else self._counts.get()
        for batch in rows:
            feedback += len(batch)
            complaints += int(batch["is_low"].sum())
            closes_at = int(batch["closes_at"].iloc[0])
        if is_new:
            is_closed = closes_at <= timerValues.getCurrentWatermarkInMs()
            if not is_closed:
                self._handle.registerTimer(closes_at)
        self._counts.update((feedback, complaints, is_closed))
        if is_closed:
            yield self._current(key)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        feedback, complaints, _ = self._counts.get()
        self._counts.update((feedback, complaints, True))
        yield self._current(key)

    def close(self) -> None:
        pass


def daily_counts(
    lines: DataFrame, lateness: dt.timedelta = LATENESS, disorder: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Streaming counts per (day, region), each emitted once its day has closed.

    The clock is the time of arrival, so a line dated in the future closes no
    day.  It runs behind by ``disorder``, how far landed files usually stray
    from the order of arrival; that saves corrections but isn't needed for
    right counts.  The clock's column ends here, so Spark drops no line as late.
    """
    clocked = lines.withWatermark("received_at", f"{int(disorder.total_seconds())} seconds")
    return (
        counted_lines(clocked, lateness)
        .groupBy(*DAY)
        .transformWithStateInPandas(DayCounter(), COUNTS_SCHEMA, outputMode="Append", timeMode="EventTime")
    )


@contextmanager
def _timer_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER) if before is None else spark.conf.set(STATE_PROVIDER, before)


def _started(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def counts_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    once: bool = True,
    lateness: dt.timedelta = LATENESS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the counts of closed days, and their corrections, to the Parquet ``sink``."""
    counts = daily_counts(read_landing(spark, landing, max_files_per_trigger=max_files_per_trigger), lateness)
    with _timer_state(spark):
        return _started(counts.writeStream.format("parquet").option("path", sink), checkpoint, once)


def corrected(emitted: DataFrame) -> DataFrame:
    """The valid counts of each (day, region) among emitted ones."""
    highest = [F.max(c).alias(c) for c in ("feedback_count", "complaints")]
    return emitted.groupBy(*DAY).agg(*highest)


def open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts so far of the days that the stream hasn't closed, from its saved state."""
    state = spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint)
    return state.filter(~F.col("value.is_closed")).select("key.*", "value.feedback_count", "value.complaints")


def final_counts(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """All counts at the end of an input: what the stream emitted, and the open days."""
    emitted = corrected(spark.read.schema(COUNTS_SCHEMA).parquet(sink))
    return emitted.unionByName(open_days(spark, checkpoint))


# ---------------------------------------------------------------- alerts

ALERTS_SCHEMA = "region string, period date, complaints long, expected double, z_score double"
SPIKE = ["region", "period"]
WINDOW = 28


def changed_regions(counts: DataFrame) -> DataFrame:
    """Each region among ``counts`` and its first day there."""
    return counts.groupBy("region").agg(F.min("feedback_date").alias("since"))


def spike_alerts(
    counts: DataFrame, changed: DataFrame | None = None, window: int = WINDOW, threshold: float = 3.0
) -> DataFrame:
    """(region, period) rows whose complaints exceed the region's robust baseline.

    A region's series runs from its first to its last day with complaints,
    days between them without any count 0.  With ``changed`` (region, since),
    only those regions are scored, and only from that day on; of the time
    before, the days of one window are laid out.
    """
    days = counts.filter(F.col("complaints") > 0).select("region", F.col("feedback_date").alias("period"), "complaints")
    if changed is None:
        changed = days.select("region", F.lit(None).cast("date").alias("since")).distinct()
    spans = (
        days.groupBy("region")
        .agg(F.min("period").alias("first"), F.max("period").alias("last"))
        .join(changed, "region")
        .withColumn("first", F.greatest("first", F.date_sub("since", window)))
        .filter(F.col("first") <= F.col("last"))
    )
    calendar = spans.select("region", "since", F.explode(F.sequence("first", "last")).alias("period"))
    series = calendar.join(days, SPIKE, "left").na.fill(0, ["complaints"])
    scored = anomalies.score_series(series, window, threshold, by=["region", "since"])
    is_due = F.col("since").isNull() | (F.col("period") >= F.col("since"))
    return scored.filter(is_due & F.col("is_anomaly")).select(*SPIKE, "complaints", "expected", "z_score")


def standing_alerts(log: DataFrame) -> DataFrame:
    """The alerts in force: of each (region, period) the last entry, unless that withdraws it."""
    entry = F.struct("complaints", "expected", "z_score")
    last = log.groupBy(*SPIKE).agg(F.max_by(entry, "batch_id").alias("entry"))
    return last.select(*SPIKE, "entry.*").filter(F.col("z_score").isNotNull())


def alert_batches(history: str, alerts: str, window: int = WINDOW, threshold: float = 3.0):
    """A ``foreachBatch`` function that stores emitted counts and alerts spikes in them.

    Both logs take each batch once, so a batch run again after a restart adds
    nothing and no spike is alerted twice.  When a correction changes a day,
    later days of its region are scored again; the log then gets the alerts
    that are new or different, and an entry without ``z_score`` for each one
    that no longer holds.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, f"{batch_id:012d}"
        numbered = lambda df: df.select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        count_log, alert_log = AppendLog(spark, history), AppendLog(spark, alerts)
        if not count_log.append_once(numbered(batch), tag):
            # Stored before a restart; the stream still has to save its state.
            batch.write.format("noop").mode("overwrite").save()
        counts = count_log.read(f"batch_id long, {COUNTS_SCHEMA}").filter(F.col("batch_id") <= batch_id)
        changed = changed_regions(counts.filter(F.col("batch_id") == batch_id))
        if alert_log.done(tag) or changed.isEmpty():
            return
        now = spike_alerts(corrected(counts), changed, window, threshold)
        log = alert_log.read(f"batch_id long, {ALERTS_SCHEMA}")
        before = standing_alerts(log).join(changed, "region").filter(F.col("period") >= F.col("since"))
        values = ["complaints", "expected", "z_score"]
        both = now.alias("now").join(before.alias("before"), SPIKE, "full")
        differs = ~F.struct("now.complaints", "now.z_score").eqNullSafe(F.struct("before.complaints", "before.z_score"))
        alert_log.append_once(numbered(both.filter(differs).select(*SPIKE, *[f"now.{v}" for v in values])), tag)

    return run


def alert_stream(
    spark: SparkSession,
    landing: str,
    history: str,
    alerts: str,
    checkpoint: str,
    once: bool = True,
    lateness: dt.timedelta = LATENESS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert complaint spikes per region as days close; see :func:`alert_batches`."""
    counts = daily_counts(read_landing(spark, landing, max_files_per_trigger=max_files_per_trigger), lateness)
    with _timer_state(spark):
        return _started(counts.writeStream.foreachBatch(alert_batches(history, alerts)), checkpoint, once)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The counts of closed days that the alert stream has stored."""
    return corrected(AppendLog(spark, history).read(f"batch_id long, {COUNTS_SCHEMA}"))


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts in force."""
    return standing_alerts(AppendLog(spark, alerts).read(f"batch_id long, {ALERTS_SCHEMA}"))


def final_alerts(spark: SparkSession, history: str, alerts: str, checkpoint: str) -> DataFrame:
    """All alerts at the end of an input: those in force, and spikes among the days still open."""
    still_open = open_days(spark, checkpoint)
    counts = read_history(spark, history).unionByName(still_open)
    changed = changed_regions(still_open)
    untouched = (
        read_alerts(spark, alerts)
        .join(changed, "region", "left")
        .filter(F.col("since").isNull() | (F.col("period") < F.col("since")))
        .drop("since")
    )
    return untouched.unionByName(spike_alerts(counts, changed))
