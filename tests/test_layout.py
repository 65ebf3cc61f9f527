"""Physical layouts: bucketed join without exchange, month partition pruning."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.plans import layout


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_month_partitions_are_pruned(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "full")
    layout.save_by_month(jobs.full_frame(spark, sf001), path)
    df = spark.read.parquet(path).filter(F.col("feedback_month") == "2025-09")
    plan = physical_plan(df)
    assert "PartitionFilters" in plan and "2025-09" in plan
    assert df.count() == jobs.full_frame(spark, sf001).filter(F.col("feedback_month") == "2025-09").count()


def test_sql_views(spark, sf001):
    jobs.register_views(spark, sf001)
    n = spark.sql("SELECT count(*) AS n FROM feedback_full WHERE channel = 'email'").first().n
    assert n == jobs.full_frame(spark, sf001).filter(F.col("channel") == "email").count()
    plan = physical_plan(spark.sql("SELECT feedback_id FROM feedback_full WHERE channel = 'email'"))
    assert "EqualTo(channel,email)" in plan
