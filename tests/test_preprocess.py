"""Cleaning and ingest checked against the plain-Python rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from feedlens.functions.sql import register_functions
from feedlens.functions.text import mask_pii


def _raw(base):
    return pd.read_parquet(os.path.join(base, "feedback_raw.parquet"))


def test_texts_with_and_without_signs_are_masked_alike(spark):
    # Texts made up for the test.
    texts = [
        None, "", "  no\tsigns \u00a0 here ", "call +49 170 1234567 now", "+49 170 1234567 or me@example.org",
        "see www.example.org/a@b", "http only", "https://example.org 0170/1234567", "@j\u00fcrgen 12345678", "WWW.EXAMPLE.ORG",
    ]
    register_functions(spark)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = frame.select(mask_pii("text").alias("quick"), F.expr("mask_pii(text)").alias("all_patterns")).collect()
    assert [r.quick for r in rows] == [r.all_patterns for r in rows]
    assert rows[3].quick == "call <phone> now" and rows[4].quick == "<phone> or <email>"


def test_texts_without_signs_are_not_searched_for_addresses(spark):
    plan = spark.range(1).select(mask_pii(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and "Contains" in plan
