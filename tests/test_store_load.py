"""Loading result tables into a store that keeps its declared rules."""

from __future__ import annotations

from feedlens import jobs
from feedlens.plans import load
from feedlens.sources import store


def test_registered_load_covers_all_tables(spark, sf0001):
    report = {r.table_name: r for r in jobs.load_feedback_store(spark, sf0001).collect()}
    assert set(report) == {"feedback", "topics", "feedback_analysis", "model_runs"}
    assert all(r.rows_read == r.rows_written + r.rows_rejected for r in report.values())
