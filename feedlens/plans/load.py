"""Loading the result tables into a store that keeps its declared rules.

Parquet enforces neither CHECK rules nor references, so the load does.  The
tables are written parents first, and analysis rows are checked against what
was written: when a feedback row is rejected, its analysis goes with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.tables import VersionedTables

RULE = "broken_rule"
REJECTED_SUFFIX = "_rejected"


def _missing(rows: DataFrame, key: str, parents: DataFrame) -> tuple[DataFrame, F.Column]:
    """``rows`` beside a flag column, and whether a row's key is unknown to ``parents``."""
    flag = f"_{key}_known"
    known = parents.select(key).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, key, "left"), F.col(flag).isNull()


def checked_feedback(feedback: DataFrame) -> DataFrame:
    """Feedback rows with the rule they break, NULL for good rows."""
    bad = ~F.col("rating").between(1, 5)
    return feedback.withColumn(RULE, F.when(bad, "rating_check"))


def checked_analysis(analysis: DataFrame, feedback: DataFrame, topics: DataFrame) -> DataFrame:
    """Analysis rows with the first rule they break against the tables written."""
    rows, no_feedback = _missing(analysis, "feedback_id", feedback)
    rows, no_topic = _missing(rows, "topic_id", topics)
    rule = F.when(no_feedback, "analysis_fk_feedback").when(
        F.col("topic_id").isNotNull() & no_topic, "analysis_fk_topic"
    )
    return rows.select(*analysis.columns, rule.alias(RULE))


def load_tables(
    spark: SparkSession,
    tables: VersionedTables,
    feedback: DataFrame,
    topics: DataFrame,
    analysis: DataFrame,
    model_runs: DataFrame,
) -> DataFrame:
    """Fill an empty store; returns rows read, written and rejected per table.

    Rows that break a rule go to ``<table>_rejected`` with the rule's name;
    all others are written unchanged.  Every count is taken while writing.
    """
    report = []

    def load(name: str, rows: DataFrame, checked: DataFrame) -> None:
        written = tables.write(name, checked.filter(F.col(RULE).isNull()), columns=rows.columns)
        rejected = tables.write(name + REJECTED_SUFFIX, checked.filter(F.col(RULE).isNotNull()))
        report.append((name, written + rejected, written, rejected))

    unchecked = F.lit(None).cast("string")
    load("feedback", feedback, checked_feedback(feedback))
    load("topics", topics, topics.withColumn(RULE, unchecked))
    load("feedback_analysis", analysis, checked_analysis(analysis, tables.read("feedback"), tables.read("topics")))
    load("model_runs", model_runs, model_runs.withColumn(RULE, unchecked))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
    )
