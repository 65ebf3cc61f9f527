"""Tables behind the interactive analysis view.

The selection is a set of predicates on stored feedback columns (date range,
multi-value dimension lists); applied to the lazy ``feedback_full`` view they
are pushed below the join into the Parquet scan, so the view never loads the
whole store.  Every chart table is an aggregate of the selection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.ratings import count_if
from feedlens.operators.enrich import ANALYSED_SQL, FEEDBACK_FULL_SQL
from feedlens.schema import DIMENSIONS, SENTIMENT_LABELS

_WITH_E = "WITH e AS (" + ANALYSED_SQL + ")\n"


def selection(
    full: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    channel: Sequence[str] | None = None,
    plan: Sequence[str] | None = None,
    region: Sequence[str] | None = None,
    customer_segment: Sequence[str] | None = None,
) -> DataFrame:
    """Rows with ``start <= feedback_date <= end`` and dimension values in lists.

    ``None`` bounds and empty lists mean "no filter".  Values compare exactly.
    """
    out = full
    if start is not None:
        out = out.filter(F.col("feedback_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("feedback_date") <= F.lit(end).cast("date"))
    for name, values in zip(DIMENSIONS, (channel, plan, region, customer_segment)):
        if values:
            out = out.filter(F.col(name).isin(list(values)))
    return out


def filter_options(frame: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each dimension plus first and last date."""
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
            for d in DIMENSIONS
        ]
    )
    dims = (
        frame.select(F.explode(pairs).alias("p"))
        .select("p.dimension", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    dates = frame.agg(
        F.min("feedback_date").alias("lo"), F.max("feedback_date").alias("hi")
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("date_min").alias("dimension"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("date_max").alias("dimension"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("p")
    ).select("p.dimension", "p.value").filter(F.col("value").isNotNull())
    return dims.unionByName(dates).orderBy("dimension", "value")


FILTER_OPTIONS_SQL = _WITH_E + """
SELECT * FROM (
  SELECT DISTINCT 'channel' AS dimension, channel AS value FROM e WHERE channel IS NOT NULL
  UNION ALL SELECT DISTINCT 'plan', plan FROM e WHERE plan IS NOT NULL
  UNION ALL SELECT DISTINCT 'region', region FROM e WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'customer_segment', customer_segment FROM e
            WHERE customer_segment IS NOT NULL
  UNION ALL SELECT 'date_min', strftime(min(feedback_date), '%Y-%m-%d') FROM e HAVING count(*) > 0
  UNION ALL SELECT 'date_max', strftime(max(feedback_date), '%Y-%m-%d') FROM e HAVING count(*) > 0
) ORDER BY dimension, value
"""


def sentiment_distribution(sel: DataFrame) -> DataFrame:
    """Exactly three rows (negative, neutral, positive) with zero-filled counts."""
    # One global aggregate with a conditional count per label: no join, and
    # labels without rows come out as 0.
    label = F.col("sentiment_label")
    counts = sel.agg(*[count_if(label == s).alias(s) for s in SENTIMENT_LABELS])
    cells = F.array(
        *[
            F.struct(F.lit(s).alias("sentiment"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("count"))
            for s in SENTIMENT_LABELS
        ]
    )
    return counts.select(F.inline(cells))


SENTIMENT_DISTRIBUTION_SQL = _WITH_E + """
SELECT l.sentiment, count(e.feedback_id) AS count
FROM (VALUES (0, 'negative'), (1, 'neutral'), (2, 'positive')) l(pos, sentiment)
LEFT JOIN e ON e.sentiment_label = l.sentiment
GROUP BY l.pos, l.sentiment ORDER BY l.pos
"""


def channel_sentiment_share(sel: DataFrame) -> DataFrame:
    """Per channel the count and percent of each sentiment label."""
    counts = sel.groupBy("channel", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("channel"))
    return counts.withColumn("share", F.col("count") * F.lit(100.0) / total).orderBy(
        "channel", "sentiment_label"
    )


CHANNEL_SENTIMENT_SHARE_SQL = _WITH_E + """
SELECT channel, sentiment_label, count(*) AS count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM e GROUP BY channel, sentiment_label ORDER BY channel, sentiment_label
"""


def weekly_sentiment_volume(sel: DataFrame) -> DataFrame:
    """Feedback volume per (Monday week, sentiment label)."""
    return (
        sel.groupBy("feedback_week", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("feedback_week", "sentiment_label")
    )


WEEKLY_SENTIMENT_VOLUME_SQL = _WITH_E + """
SELECT feedback_week, sentiment_label, count(*) AS count
FROM e GROUP BY feedback_week, sentiment_label ORDER BY feedback_week, sentiment_label
"""


def daily_complaints(frame: DataFrame) -> DataFrame:
    """Feedback and complaint counts per day present (no zero filling)."""
    return (
        frame.groupBy("feedback_date")
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            count_if(F.col("is_complaint") == 1).alias("complaints"),
        )
        .orderBy("feedback_date")
    )


DAILY_COMPLAINTS_SQL = _WITH_E + """
SELECT feedback_date, count(*) AS feedback_count,
       count(*) FILTER (WHERE is_complaint = 1) AS complaints
FROM e GROUP BY feedback_date ORDER BY feedback_date
"""


def topic_overview(topics: DataFrame, analysis: DataFrame) -> DataFrame:
    """Every topic with its assigned analysis rows: count, mean score, negatives.

    The analysis table is aggregated per topic first (map-side combine), so
    only one row per topic reaches the join with the small topic table.
    """
    per_topic = (
        analysis.filter(F.col("topic_id").isNotNull())
        .groupBy("topic_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            count_if(F.col("sentiment_label") == "negative").alias("neg"),
        )
    )
    return (
        topics.select("topic_id", "topic_label", "top_terms")
        .join(per_topic, "topic_id", "left")
        .select(
            "topic_id",
            "topic_label",
            "top_terms",
            F.coalesce("n", F.lit(0)).cast("long").alias("feedback_count"),
            "avg_sentiment",
            F.coalesce(F.col("neg") / F.col("n"), F.lit(0.0)).alias("negative_share"),
        )
        .orderBy(F.col("feedback_count").desc(), "topic_id")
    )


TOPIC_OVERVIEW_SQL = """
SELECT t.topic_id, t.topic_label, t.top_terms, count(a.feedback_id) AS feedback_count,
       avg(a.sentiment_score)::DOUBLE AS avg_sentiment,
       coalesce(1.0::DOUBLE * count(*) FILTER (WHERE a.sentiment_label = 'negative')
                / NULLIF(count(a.feedback_id), 0), 0.0) AS negative_share
FROM topics t LEFT JOIN feedback_analysis a ON a.topic_id = t.topic_id
GROUP BY t.topic_id, t.topic_label, t.top_terms
ORDER BY feedback_count DESC, t.topic_id
"""


def topic_month_trend(sel: DataFrame) -> DataFrame:
    """Complaints per (month, topic) of the selection, to follow topics over time."""
    return (
        sel.filter((F.col("is_complaint") == 1) & F.col("topic_id").isNotNull())
        .groupBy("feedback_month", "topic_id")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.max("topic_label").alias("topic_label"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
        .select("feedback_month", "topic_id", "topic_label", "complaints", "avg_sentiment")
        .orderBy("feedback_month", F.col("complaints").desc(), "topic_id")
    )


TOPIC_MONTH_TREND_SQL = "WITH s AS (" + FEEDBACK_FULL_SQL + """)
SELECT feedback_month, topic_id, max(topic_label) AS topic_label, count(*) AS complaints,
       avg(sentiment_score)::DOUBLE AS avg_sentiment
FROM s WHERE is_complaint = 1 AND topic_id IS NOT NULL
GROUP BY feedback_month, topic_id ORDER BY feedback_month, complaints DESC, topic_id
"""


def topic_counts_in_selection(overview: DataFrame, sel: DataFrame) -> DataFrame:
    """Topic overview plus the number of selected rows carrying each topic label.

    Matching is by label: two topics sharing a label get the same count.
    """
    per_label = (
        sel.filter(F.col("topic_id").isNotNull() & F.col("topic_label").isNotNull())
        .groupBy("topic_label")
        .agg(F.count(F.lit(1)).alias("in_selection"))
    )
    return (
        overview.join(per_label, "topic_label", "left")
        .select("topic_id", "topic_label", "top_terms", "feedback_count", "in_selection")
        .orderBy(F.col("feedback_count").desc(), "topic_id")
    )


TOPIC_COUNTS_IN_SELECTION_SQL = """
WITH o AS ({overview}),
s AS ({full}),
l AS (SELECT topic_label, count(*) AS in_selection FROM s
      WHERE topic_id IS NOT NULL AND topic_label IS NOT NULL GROUP BY topic_label)
SELECT o.topic_id, o.topic_label, o.top_terms, o.feedback_count, l.in_selection
FROM o LEFT JOIN l ON o.topic_label = l.topic_label
ORDER BY o.feedback_count DESC, o.topic_id
""".format(overview=TOPIC_OVERVIEW_SQL.replace("ORDER BY feedback_count DESC, t.topic_id", ""),
           full=FEEDBACK_FULL_SQL)

SEARCH_COLUMNS = [
    "feedback_id",
    "created_at",
    "channel",
    "plan",
    "customer_segment",
    "rating",
    "sentiment_label",
    "sentiment_score",
    "complaint_category",
    "topic_label",
    "text",
]


def search_matches(
    sel: DataFrame,
    query: str | None = None,
    sentiments: Sequence[str] = tuple(SENTIMENT_LABELS),
) -> DataFrame:
    """All selected rows whose text contains ``query`` (case-insensitive, literal).

    Both sides are upper-cased with Unicode rules (so 'ß' matches 'SS'); the
    query is a literal substring, never a pattern.
    """
    out = sel.filter(F.col("sentiment_label").isin(list(sentiments)))
    if query:
        out = out.filter(F.contains(F.upper(F.col("text")), F.upper(F.lit(query))))
    return out.select(*SEARCH_COLUMNS)


def search_feedback_text(
    sel: DataFrame,
    query: str | None = None,
    sentiments: Sequence[str] = tuple(SENTIMENT_LABELS),
    limit: int = 1000,
) -> DataFrame:
    """The newest ``limit`` matches (a top-k, run as a bounded sort per task)."""
    return (
        search_matches(sel, query, sentiments)
        .orderBy(F.col("created_at").desc(), "feedback_id")
        .limit(limit)
    )


SEARCH_FEEDBACK_TEXT_SQL = "WITH s AS (" + FEEDBACK_FULL_SQL + """)
SELECT feedback_id, created_at, channel, plan, customer_segment, rating, sentiment_label,
       sentiment_score, complaint_category, topic_label, text
FROM s WHERE sentiment_label IN ('negative', 'neutral', 'positive')
ORDER BY created_at DESC, feedback_id LIMIT 1000
"""


def export_csv(frame: DataFrame, path: str) -> None:
    """Write a selection as CSV files with a header (one folder, many parts)."""
    frame.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def topic_examples(sel: DataFrame, label: str, n: int = 8) -> DataFrame:
    """Up to ``n`` example rows of the topic carrying ``label``."""
    return (
        sel.filter(F.col("topic_label") == F.lit(label))
        .select("feedback_id", "created_at", "channel", "rating", "text")
        .orderBy("created_at", "feedback_id")
        .limit(n)
    )


def topic_examples_by_id(sel: DataFrame, topic_id: int | None = None, n: int = 8) -> DataFrame:
    """Up to ``n`` example rows of a topic, or of every topic that occurs."""
    rows = sel.filter(F.col("topic_id").isNotNull() if topic_id is None else F.col("topic_id") == topic_id)
    oldest = Window.partitionBy("topic_id").orderBy("created_at", "feedback_id")
    columns = ["topic_id", "topic_label", "feedback_id", "created_at", "channel", "rating", "text"]
    return rows.select(*columns, F.row_number().over(oldest).alias("place")).filter(F.col("place") <= n).drop("place")


def negative_examples_for_month(
    frame: DataFrame, month: str | None = None, limit: int = 5
) -> DataFrame:
    """The ``limit`` most negative texts of a month, lowest score first.

    Without ``month`` the latest month present is used.  Its negative rows
    come first in one top-``limit`` order over all rows; what else reaches the
    top, where the month has fewer, is dropped afterwards.
    """
    rows = frame if month is None else frame.filter(F.col("feedback_month") == F.lit(month))
    negative = F.coalesce(F.col("sentiment_label") == "negative", F.lit(False))
    first = rows.orderBy(F.desc("feedback_month"), negative.desc(), "sentiment_score", "feedback_id").limit(limit)
    return (
        first.withColumn("latest", F.max("feedback_month").over(Window.partitionBy()))
        .filter(negative & (F.col("feedback_month") == F.col("latest")))
        .orderBy("sentiment_score", "feedback_id")
        .select(
            "feedback_id",
            "created_at",
            "channel",
            "complaint_category",
            "rating",
            "text",
            "sentiment_score",
        )
    )


NEGATIVE_EXAMPLES_FOR_MONTH_SQL = _WITH_E + """
SELECT feedback_id, created_at, channel, complaint_category, rating, text, sentiment_score
FROM e WHERE sentiment_label = 'negative'
  AND feedback_month = (SELECT max(feedback_month) FROM e)
ORDER BY sentiment_score, feedback_id LIMIT 5
"""
