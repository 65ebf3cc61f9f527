"""Model laws: sentiment quality and persistence, topic assignment, batch run."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import pretrained
from feedlens.sources import store


def test_plugged_in_scorer(spark):
    def scorer():
        # Made up for the test: negative when the text says so, else undecided.
        return lambda texts: np.array([[0.8, 0.1, 0.1] if "bad" in t else [0.2, 0.6, 0.2] for t in texts])

    df = spark.createDataFrame([("a", "good"), ("b", "too bad"), ("c", None)], "feedback_id string, clean_text string")
    got = {r.feedback_id: tuple(r)[1:] for r in pretrained.score_texts(df, scorer, batch_size=2).collect()}
    assert got == {"a": ("neutral", 0.0, 0.6), "b": ("negative", -0.7, 0.8), "c": ("neutral", 0.0, 0.6)}


@pytest.fixture(scope="module")
def review_model(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "reviews")
    reviews = store.product_reviews(spark, sf001)
    kept, held_out = reviews.randomSplit([0.8, 0.2], seed=1)
    return pretrained.train_on_reviews(kept.coalesce(2), path), held_out


def accuracy(scored):
    """(share labelled right, share of the most frequent label)."""
    pairs = Counter(map(tuple, scored.collect()))
    total = pairs.total()
    actual = Counter(a for (a, _), n in pairs.items() for _ in range(n))
    return sum(n for (a, p), n in pairs.items() if a == p) / total, max(actual.values()) / total


def test_tweets_scored_by_a_saved_model(spark, sf001, review_model):
    got = jobs.analyze_support_tweets(spark, sf001, review_model[0]).toPandas()
    assert len(got) and got.feedback_id.is_unique and not got.text.str.contains(r"@\w").any()
    assert (got.is_complaint == (got.sentiment_label == "negative")).all()
    per_text = got.groupby("clean_text")[["sentiment_label", "sentiment_score"]].nunique()
    assert (per_text == 1).all().all()
