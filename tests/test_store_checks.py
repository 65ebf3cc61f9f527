"""Constraint checks, label agreement metrics, model-run log and the split."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import model_runs, quality


def test_constraints_on_hand_made_rows(spark):
    fb = spark.createDataFrame(
        [("a", 1, "x"), ("a", 7, "y"), ("b", None, None), (None, 3, "z")],
        "feedback_id string, rating int, text string",
    )
    an = spark.createDataFrame(
        [("a", 1), ("c", 2), ("c", None)], "feedback_id string, topic_id int"
    )
    tp = spark.createDataFrame([(1, "t")], "topic_id int, topic_label string")
    mr = spark.createDataFrame([("r1", 0.5)], "run_id string, accuracy double")
    got = {
        r.constraint_name: r.violations
        for r in quality.constraint_violations(fb, an, tp, mr).collect()
    }
    assert got == {
        "feedback_pk": 2,
        "analysis_pk": 2,
        "topics_pk": 0,
        "model_runs_pk": 0,
        "analysis_fk_feedback": 2,
        "analysis_fk_topic": 1,
        "rating_check": 1,
        "not_null": 2,
    }


def test_split_laws(spark, sf001):
    f = pd.read_parquet(os.path.join(sf001, "feedback.parquet"))
    rated = f[f.rating.notna()]
    got = jobs.stratified_holdout_split(spark, sf001).toPandas()
    assert len(got) == len(rated) and got.feedback_id.is_unique
    again = jobs.stratified_holdout_split(spark, sf001).toPandas()
    assert got.sort_values("feedback_id").side.tolist() == again.sort_values("feedback_id").side.tolist()
    for lab, g in got.groupby("label"):
        n = len(g)
        n_test = (g.side == "test").sum()
        assert abs(n_test - 0.2 * n) <= max(2, 4 * math.sqrt(n * 0.2 * 0.8))
        if n >= 5:
            assert 0 < n_test < n


def test_split_is_exact_per_class(spark, sf001):
    got = jobs.stratified_holdout_split(spark, sf001).toPandas()
    for lab, g in got.groupby("label"):
        assert (g.side == "test").sum() == round(0.2 * len(g))
