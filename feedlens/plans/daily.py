"""Scheduled daily runs: each merges one day's landed lines into the store.

Days depend on each other only through the ids they merge, so any number of
days is worked out at once: every day is cleaned on its own in shared passes,
and what a run found in the table follows from the first day that merged each
id.  A thousand days therefore cost the same few Spark jobs as one, instead of
one rewrite of the store per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.preprocess import CLEAN_COLUMNS, merge_feedback, preprocess, split_batch
from feedlens.plans.tables import VersionedTables
from feedlens.session import computed_once
from feedlens.sources.ingest import map_exports
from feedlens.sources.store import spread

FEEDBACK = "feedback"
REJECTED = "rejected_feedback"


def tagged_by_day(landed: DataFrame) -> DataFrame:
    """Landed lines with ``run_date``, the UTC day they arrived.

    Lines without an arrival time belong to no run and are left out.
    """
    return landed.withColumn("run_date", F.to_date("received_at")).filter(F.col("run_date").isNotNull())


def cleaned_per_day(landed: DataFrame, min_words: int = 2) -> DataFrame:
    """Cleaned rows of every day, each day cleaned as if it were the only one."""
    return preprocess(map_exports(tagged_by_day(landed), keep=["run_date"]), min_words, "run_date")


def latest_accepted(accepted: DataFrame) -> DataFrame:
    """Per feedback_id the row of the last day that merged it."""
    row = F.struct(*CLEAN_COLUMNS)
    return accepted.groupBy("feedback_id").agg(F.max_by(row, "run_date").alias("row")).select("row.*")


def merge_history(landed: DataFrame, stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What each run changed: one row per day with landed lines.

    An id is new to the table on the first day that merges it, unless it was
    stored before; on later days it is replaced.  The running total of rows
    is taken over days, never over feedback.
    """
    accepted, rejected = split_batch(cleaned)
    by_day = lambda df, name: df.groupBy("run_date").agg(F.count(F.lit(1)).alias(name))
    first_day = accepted.groupBy("feedback_id").agg(F.min("run_date").alias("run_date"))
    inserted = first_day.join(stored.select("feedback_id"), "feedback_id", "left_anti")
    counts = by_day(tagged_by_day(landed), "landed")
    for part in (by_day(cleaned, "cleaned"), by_day(rejected, "rejected"), by_day(inserted, "inserted")):
        counts = counts.join(part, "run_date", "left")
    before = stored.count()
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.na.fill(0).select(
        "run_date",
        "landed",
        "cleaned",
        "rejected",
        (F.col("cleaned") - F.col("rejected") - F.col("inserted")).alias("replaced"),
        "inserted",
        (F.lit(before) + F.sum("inserted").over(so_far)).alias("stored_rows"),
    )


def merge_days(
    landed: DataFrame, tables: VersionedTables, stored: DataFrame | None = None, min_words: int = 2
) -> DataFrame:
    """Run every day of ``landed`` in order against the stored feedback.

    The runs start from ``stored``, by default the feedback table in ``tables``.
    Writes the feedback table as the last run leaves it and the rows that the
    runs reject, with run date and reason, and returns :func:`merge_history`.
    ``landed`` may hold one day or years.  A day that is run again after the
    latest one replaces its own rows with equal ones and its own rejected
    rows, so repeating the latest run changes nothing.
    """
    stored = tables.read(FEEDBACK) if stored is None else stored
    cleaned = computed_once(cleaned_per_day(spread(landed), min_words))
    accepted, rejected = split_batch(cleaned)
    history = computed_once(merge_history(landed, stored, cleaned))
    if tables.exists(REJECTED):
        other_days = tables.read(REJECTED).join(F.broadcast(history.select("run_date")), "run_date", "left_anti")
        rejected = other_days.unionByName(rejected)
    tables.write(REJECTED, rejected)
    tables.write(FEEDBACK, merge_feedback(stored, latest_accepted(accepted)))
    return history.orderBy("run_date")
