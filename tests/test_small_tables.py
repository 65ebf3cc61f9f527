"""Relational queries on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.functions.ratings import nps_group
from feedlens.functions.sql import register_functions, review_report
from feedlens.operators import dashboard, quality, segments

COLUMNS = (
    "feedback_id string, feedback_month string, region string, complaint_category string, rating double, "
    "nps_group string, sentiment_label string, sentiment_score double, is_complaint int"
)


@pytest.fixture(scope="module")
def frame(spark):
    rows = [
        ("a", "2025-01", "north", "billing", 1.0, "detractor", "negative", -0.9, 1),
        ("b", "2025-02", "north", "billing", 5.0, "promoter", "positive", 0.8, 0),
        ("c", "2025-02", "north", "network", 2.0, "detractor", "negative", -0.5, 1),
        ("d", "2025-02", "south", "network", 5.0, "promoter", "positive", 0.9, 0),
        ("e", "2025-03", "north", "billing", 1.0, "detractor", "negative", -0.7, 1),
        ("f", "2025-03", "north", "network", 1.0, "detractor", "negative", -0.8, 1),
        ("g", "2025-03", "north", "network", 2.0, "detractor", "neutral", 0.0, 1),
        ("h", "2025-03", "south", "other", None, None, "positive", 0.4, 0),
    ]
    with_text = spark.createDataFrame(rows, COLUMNS)
    for column in ("created_at", "channel", "text"):
        with_text = with_text.withColumn(column, F.lit(None).cast("string"))
    return with_text


def test_region_nps_drop(frame):
    # South has no rated row in March.
    assert [tuple(r) for r in segments.region_nps_drop(frame).collect()] == [("north", 0.0, -100.0, 100.0)]


def test_negative_examples(frame):
    ids = lambda df: [r.feedback_id for r in df.collect()]
    assert ids(dashboard.negative_examples_for_month(frame)) == ["f", "e"]
    assert ids(dashboard.negative_examples_for_month(frame, limit=1)) == ["f"]
    assert ids(dashboard.negative_examples_for_month(frame, "2025-01")) == ["a"]
    # The latest month has no negative row: none of an earlier month takes its place.
    assert ids(dashboard.negative_examples_for_month(frame.where("feedback_id not in ('e', 'f')"))) == []


def test_constraint_violations(spark):
    feedback = spark.createDataFrame(
        [("a", "x", 5.0), ("a", "x", 0.0), ("b", None, 9.0), (None, "x", None), (None, "x", None)],
        "feedback_id string, text string, rating double",
    )
    analysis = spark.createDataFrame(
        [("a", 1), ("c", 2), ("c", None), (None, 3)], "feedback_id string, topic_id int"
    )
    topics = spark.createDataFrame([(1, "t"), (1, None), (3, "t")], "topic_id int, topic_label string")
    runs = spark.createDataFrame([], "run_id string")
    got = [tuple(r) for r in quality.constraint_violations(feedback, analysis, topics, runs).collect()]
    assert got == [
        ("feedback_pk", 2),
        ("analysis_pk", 2),
        ("topics_pk", 2),
        ("model_runs_pk", 0),
        ("analysis_fk_feedback", 2),
        ("analysis_fk_topic", 1),
        ("rating_check", 2),
        ("not_null", 5),
    ]


def test_sql_functions(spark):
    register_functions(spark)
    masked, clean = spark.sql(
        "SELECT mask_pii(t), clean_text(t) FROM VALUES ('Mail jo@example.org,  don''t CALL!') AS v(t)"
    ).first()
    assert masked == "Mail <email> , don't CALL!"
    assert clean == "mail don't call"
    assert tuple(spark.sql("SELECT mask_pii(NULL), rating_sentiment(2.5), nps_group(4.5)").first()) == (
        "",
        "positive",
        "detractor",
    )


def test_promoter_score_aggregates_in_sql(spark):
    register_functions(spark)
    got = spark.sql(
        "SELECT k, nps(g) FROM VALUES (1, 'promoter'), (1, 'passive'), (1, 'detractor'), (1, 'promoter'), (1, NULL), "
        "(2, NULL), (3, 'detractor') AS t(k, g) GROUP BY k ORDER BY k"
    )
    assert [tuple(r) for r in got.collect()] == [(1, 25.0), (2, None), (3, -100.0)]


def test_review_report(spark):
    rows = [(5.0, "bill"), (1.0, "the BILL, call 0171 2345678"), (None, "nice"), (3.0, None), (5.0, "<user> on a bill")]
    got = {r.category: tuple(r)[1:] for r in review_report(spark.createDataFrame(rows, "rating double, text string")).collect()}
    (billing,) = set(got) - {"other"}
    assert got == {billing: (3, 2, pytest.approx(100 / 3)), "other": (2, 0, -100.0)}
