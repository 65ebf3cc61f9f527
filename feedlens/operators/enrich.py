"""The analysed-feedback join: stored feedback with its per-row analysis.

``analysed`` is the inner 1:1 join on ``feedback_id`` that feeds every KPI and
dashboard table.  It is an equi-join on a unique key, so it is skew-free; on a
cluster both tables are best stored bucketed by ``feedback_id`` so the join
runs without an exchange.  Filters on feedback columns applied afterwards are
pushed below the join into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEEDBACK_VIEW_COLUMNS = [
    "feedback_id",
    "created_at",
    "feedback_date",
    "feedback_week",
    "feedback_month",
    "channel",
    "plan",
    "region",
    "customer_segment",
    "rating",
    "nps_group",
    "text",
    "clean_text",
]
ANALYSIS_VIEW_COLUMNS = [
    "sentiment_label",
    "sentiment_score",
    "sentiment_confidence",
    "topic_id",
    "complaint_category",
    "is_complaint",
]
FULL_COLUMNS = [
    "feedback_id",
    "created_at",
    "feedback_date",
    "feedback_week",
    "feedback_month",
    "channel",
    "plan",
    "region",
    "customer_segment",
    "rating",
    "nps_group",
    "text",
    "clean_text",
    "sentiment_label",
    "sentiment_score",
    "sentiment_confidence",
    "topic_id",
    "topic_label",
    "complaint_category",
    "is_complaint",
]

# The joined feedback rows, as a DuckDB/Spark SQL sub-select.
ANALYSED_SQL = """
SELECT f.feedback_id, f.created_at, f.feedback_date, f.feedback_week, f.feedback_month,
       f.channel, f.plan, f.region, f.customer_segment, f.rating, f.nps_group,
       f.text, f.clean_text,
       a.sentiment_label, a.sentiment_score, a.sentiment_confidence, a.topic_id,
       a.complaint_category, a.is_complaint
FROM feedback f JOIN feedback_analysis a ON f.feedback_id = a.feedback_id
"""

FEEDBACK_FULL_SQL = """
SELECT e.feedback_id, e.created_at, e.feedback_date, e.feedback_week, e.feedback_month,
       e.channel, e.plan, e.region, e.customer_segment, e.rating, e.nps_group,
       e.text, e.clean_text, e.sentiment_label, e.sentiment_score,
       e.sentiment_confidence, e.topic_id, t.topic_label, e.complaint_category,
       e.is_complaint
FROM ({analysed}) e LEFT JOIN topics t ON e.topic_id = t.topic_id
""".format(analysed=ANALYSED_SQL)


def analysed(feedback: DataFrame, analysis: DataFrame) -> DataFrame:
    """Feedback rows that have an analysis row (inner join on feedback_id).

    Both sides are shuffled by id.  A broadcast of the analysis would put all of
    it into every task's memory, and sorting both sides the texts of a task.
    """
    a = analysis.select(*(["feedback_id"] + ANALYSIS_VIEW_COLUMNS)).hint("shuffle_hash")
    return feedback.select(*FEEDBACK_VIEW_COLUMNS).join(a, "feedback_id", "inner")


def feedback_full(feedback: DataFrame, analysis: DataFrame, topics: DataFrame) -> DataFrame:
    """The enriched view: analysed rows plus the label of their topic.

    Topics are a small dimension; Spark broadcasts them by size statistics
    and falls back to a shuffle join if the table ever grows.
    """
    t = topics.select("topic_id", "topic_label")
    return analysed(feedback, analysis).join(t, "topic_id", "left").select(*FULL_COLUMNS)


def complaints(frame: DataFrame) -> DataFrame:
    """Rows flagged as complaints."""
    return frame.filter(F.col("is_complaint") == 1)
