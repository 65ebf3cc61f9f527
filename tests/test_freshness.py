"""Results follow files that another process adds to a store between two calls."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from feedlens import jobs


@pytest.fixture()
def growing_store(sf0001, scratch_dir):
    for table in ("feedback", "feedback_analysis"):
        os.makedirs(f"{scratch_dir}/{table}.parquet")
        shutil.copy(f"{sf0001}/{table}.parquet", f"{scratch_dir}/{table}.parquet/part-0.parquet")
    return scratch_dir


def add_copy(store: str) -> None:
    """Write every row again under new ids, without Spark."""
    for table in ("feedback", "feedback_analysis"):
        rows = pq.read_table(f"{store}/{table}.parquet/part-0.parquet")
        ids = [f"NEW{x}" for x in rows["feedback_id"].to_pylist()]
        at = rows.schema.get_field_index("feedback_id")
        pq.write_table(rows.set_column(at, "feedback_id", [ids]), f"{store}/{table}.parquet/part-1.parquet")


def test_findings_and_drilldown_see_new_files(spark, growing_store):
    volume = lambda: jobs.summarize_findings(spark, growing_store).where("finding = 'volume'").first().value
    before, drill = volume(), jobs.anomaly_drilldown(spark, growing_store).count()
    add_copy(growing_store)
    assert volume() == 2 * before
    assert jobs.kpi_summary(spark, growing_store).first().total_feedback == 2 * before
    assert jobs.anomaly_drilldown(spark, growing_store).count() >= drill
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
