"""Complaint terms whose share rises sharply from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import ngram_range, tokens


def month_totals(frame: DataFrame) -> DataFrame:
    """(month, next_month, docs, previous_docs) of all months present, complaints counted."""
    in_order = Window.orderBy("month")
    return (
        frame.groupBy(F.col("feedback_month").alias("month"))
        .agg(F.count(F.when(F.col("is_complaint") == 1, 1)).alias("docs"))
        .select("month", F.lead("month").over(in_order).alias("next_month"), "docs", F.lag("docs").over(in_order).alias("previous_docs"))
    )


def emerging_terms(frame: DataFrame, min_docs: int = 3, threshold: float = 3.0) -> DataFrame:
    """Words and word pairs found in a much larger share of complaints than the month before.

    A two-proportion test per term between neighbouring months present.  Each
    count serves twice, for its own month and as the baseline of the next, so
    one aggregation over the texts answers all months.
    """
    texts = frame.filter(F.col("is_complaint") == 1).select(
        F.col("feedback_month").alias("month"), tokens(F.coalesce("clean_text", F.lit(""))).alias("words")
    )
    terms = texts.select("month", F.explode_outer(F.array_distinct(ngram_range(F.col("words"), 1, 2))).alias("term"))
    found = terms.filter(F.col("term").isNotNull()).groupBy("month", "term").agg(F.count(F.lit(1)).alias("n"))
    # One row per month of the calendar.
    months = F.broadcast(month_totals(frame))
    roles = F.array(
        F.struct(F.col("month").alias("feedback_month"), F.lit(0).alias("before"), F.col("n").alias("now")),
        F.struct(F.col("next_month").alias("feedback_month"), F.col("n").alias("before"), F.lit(0).alias("now")),
    )
    pairs = (
        found.join(months.select("month", "next_month"), "month")
        .select("term", F.inline(roles))
        .groupBy("feedback_month", "term")
        .agg(F.sum("before").alias("previous_docs"), F.sum("now").alias("current_docs"))
        .filter(F.col("current_docs") >= min_docs)
    )
    sizes = months.select(F.col("month").alias("feedback_month"), F.col("docs").alias("n"), F.col("previous_docs").alias("m"))
    b, c, m, n = (F.col(x).cast("double") for x in ("previous_docs", "current_docs", "m", "n"))
    p = (b + c) / (m + n)
    tested = pairs.join(sizes, "feedback_month").filter((F.col("m") > 0) & (b + c < m + n))
    z = (c / n - b / m) / F.sqrt(p * (1 - p) * (1 / n + 1 / m))
    return (
        tested.select("feedback_month", "term", "previous_docs", "current_docs", z.alias("z_score"))
        .filter(F.col("z_score") > threshold)
        .orderBy("feedback_month", F.desc("z_score"), "term")
    )
