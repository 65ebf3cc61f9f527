"""Constraint checks of the stored tables.

Parquet does not enforce keys, references or CHECK rules, so they are
verified by queries.  Tables that share a key are grouped by it together, so
one pass answers duplicate keys, missing references and the rules on single
rows at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONSTRAINTS = [
    "feedback_pk",
    "analysis_pk",
    "topics_pk",
    "model_runs_pk",
    "analysis_fk_feedback",
    "analysis_fk_topic",
    "rating_check",
    "not_null",
]

# Columns allowed to be NULL by the store's DDL.
NULLABLE = {
    "feedback": {"rating", "nps_group"},
    "feedback_analysis": {"topic_id"},
    "topics": set(),
    "model_runs": set(),
}


def _has_null(df: DataFrame, nullable: set[str]) -> Column:
    """Whether a row holds NULL in any column that must not be NULL."""
    return reduce(Column.__or__, [F.col(c).isNull() for c in df.columns if c not in nullable], F.lit(False))


def _keyed(df: DataFrame, key: str, role: str, has_null: Column, bad_rating: Column) -> DataFrame:
    """One slim row per row of ``df``: its key, its role and the row rules it breaks."""
    return df.select(
        F.col(key).alias("key"),
        F.lit(role).alias("role"),
        has_null.cast("long").alias("has_null"),
        F.coalesce(bad_rating, F.lit(False)).cast("long").alias("bad_rating"),
    )


def _violations(keyed: DataFrame, names: dict[str, str]) -> DataFrame:
    """(constraint_name, violations) of keyed rows, from one grouped pass.

    ``names`` maps the rules checked here to constraint names: ``parent_key``
    and ``child_key`` count rows whose key occurs more than once in that role,
    ``reference`` counts child rows whose key no parent row has, ``has_null``
    and ``bad_rating`` count rows.  NULL keys break no key or reference rule.
    """
    as_role = lambda role: F.count(F.when(F.col("role") == role, 1)).alias(role)
    per_key = keyed.groupBy("key").agg(
        as_role("parent"), as_role("child"), F.sum("has_null").alias("has_null"), F.sum("bad_rating").alias("bad_rating")
    )
    known = F.col("key").isNotNull()
    rules = {
        "parent_key": F.when(known & (F.col("parent") > 1), F.col("parent")),
        "child_key": F.when(known & (F.col("child") > 1), F.col("child")),
        "reference": F.when(known & (F.col("parent") == 0), F.col("child")),
        "has_null": F.col("has_null"),
        "bad_rating": F.col("bad_rating"),
    }
    totals = per_key.agg(*[F.coalesce(F.sum(rules[rule]), F.lit(0)).alias(name) for rule, name in names.items()])
    return totals.unpivot([], list(names.values()), "constraint_name", "violations")


def constraint_violations(
    feedback: DataFrame, analysis: DataFrame, topics: DataFrame, model_runs: DataFrame
) -> DataFrame:
    """One row per declared constraint with its number of violating rows."""
    never = F.lit(False)
    has_null = lambda df, table: _has_null(df, NULLABLE[table])
    rating = F.col("rating")
    by_feedback = _keyed(
        feedback, "feedback_id", "parent", has_null(feedback, "feedback"), (rating < 1) | (rating > 5)
    ).unionByName(_keyed(analysis, "feedback_id", "child", has_null(analysis, "feedback_analysis"), never))
    by_topic = _keyed(topics, "topic_id", "parent", has_null(topics, "topics"), never).unionByName(
        _keyed(analysis, "topic_id", "child", never, never)
    )
    runs = _keyed(model_runs, "run_id", "parent", has_null(model_runs, "model_runs"), never)
    counted = [
        _violations(
            by_feedback,
            {
                "parent_key": "feedback_pk",
                "child_key": "analysis_pk",
                "reference": "analysis_fk_feedback",
                "has_null": "not_null",
                "bad_rating": "rating_check",
            },
        ),
        _violations(by_topic, {"parent_key": "topics_pk", "reference": "analysis_fk_topic", "has_null": "not_null"}),
        _violations(runs, {"parent_key": "model_runs_pk", "has_null": "not_null"}),
    ]
    place = F.array_position(F.array(*map(F.lit, CONSTRAINTS)), F.col("constraint_name"))
    return (
        reduce(DataFrame.unionByName, counted)
        .groupBy("constraint_name")
        .agg(F.sum("violations").alias("violations"))
        .orderBy(place)
    )


def repeat_contact_rate(raw: DataFrame) -> DataFrame:
    """How many identified customers sent feedback more than once, per month.

    Landed lines with a customer reference are grouped per (arrival month,
    customer) counting distinct feedback ids, so re-sent copies of one item
    do not count as repeat contact; anonymous lines are left out.  The
    per-customer aggregate is combined map-side, so a very active customer is
    one buffer per task.
    """
    per_customer = (
        raw.filter(F.col("client_ref").isNotNull())
        .groupBy(F.date_format("received_at", "yyyy-MM").alias("month"), "client_ref")
        .agg(F.count_distinct("feedback_id").alias("items"))
    )
    return (
        per_customer.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("items") >= 2, 1)).alias("repeat_customers"),
            F.sum("items").cast("long").alias("feedback_items"),
        )
        .withColumn("repeat_share", F.col("repeat_customers") * F.lit(100.0) / F.col("customers"))
        .orderBy("month")
    )


REPEAT_CONTACT_RATE_SQL = """
WITH c AS (SELECT strftime(received_at, '%Y-%m') AS month, client_ref,
                  count(DISTINCT feedback_id) AS items
           FROM feedback_raw WHERE client_ref IS NOT NULL GROUP BY 1, 2)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE items >= 2) AS repeat_customers,
       sum(items)::BIGINT AS feedback_items,
       100.0::DOUBLE * count(*) FILTER (WHERE items >= 2) / count(*) AS repeat_share
FROM c GROUP BY month ORDER BY month
"""


def _not_null_sql(table: str, cols: list[str]) -> str:
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"SELECT count(*) FILTER (WHERE {cond}) AS n FROM {table}"


_FEEDBACK_COLS = [
    "feedback_id", "created_at", "feedback_date", "feedback_week", "feedback_month", "channel",
    "plan", "region", "customer_segment", "text", "clean_text", "word_count",
]
_ANALYSIS_COLS = [
    "feedback_id", "sentiment_label", "sentiment_score", "sentiment_confidence",
    "complaint_category", "is_complaint",
]
_TOPIC_COLS = ["topic_id", "topic_label", "top_terms", "size"]
_RUN_COLS = [
    "run_id", "run_at", "model_name", "n_train", "n_test", "accuracy", "macro_f1", "metrics_json",
]

CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT 'feedback_pk' AS constraint_name, coalesce(sum(c), 0)::BIGINT AS violations FROM
  (SELECT count(*) AS c FROM feedback WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING count(*) > 1)
UNION ALL SELECT 'analysis_pk', coalesce(sum(c), 0)::BIGINT FROM
  (SELECT count(*) AS c FROM feedback_analysis WHERE feedback_id IS NOT NULL
   GROUP BY feedback_id HAVING count(*) > 1)
UNION ALL SELECT 'topics_pk', coalesce(sum(c), 0)::BIGINT FROM
  (SELECT count(*) AS c FROM topics WHERE topic_id IS NOT NULL GROUP BY topic_id HAVING count(*) > 1)
UNION ALL SELECT 'model_runs_pk', coalesce(sum(c), 0)::BIGINT FROM
  (SELECT count(*) AS c FROM model_runs WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) > 1)
UNION ALL SELECT 'analysis_fk_feedback', count(*) FROM feedback_analysis a
  WHERE a.feedback_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM feedback f WHERE f.feedback_id = a.feedback_id)
UNION ALL SELECT 'analysis_fk_topic', count(*) FROM feedback_analysis a
  WHERE a.topic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM topics t WHERE t.topic_id = a.topic_id)
UNION ALL SELECT 'rating_check', count(*) FROM feedback
  WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
UNION ALL SELECT 'not_null', (
  ({_not_null_sql('feedback', _FEEDBACK_COLS)}) + ({_not_null_sql('feedback_analysis', _ANALYSIS_COLS)})
  + ({_not_null_sql('topics', _TOPIC_COLS)}) + ({_not_null_sql('model_runs', _RUN_COLS)}))::BIGINT
"""
