"""The merge of a cleaned batch into the stored feedback table."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import dashboard


def test_export_full_selection_as_csv(spark, sf001, scratch_dir):
    sel = dashboard.selection(jobs.full_frame(spark, sf001))
    matches = dashboard.search_matches(sel, "network")
    path = os.path.join(scratch_dir, "export")
    dashboard.export_csv(matches, path)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    assert back.count() == matches.count() > 1000 or back.count() == matches.count()
    assert back.columns == dashboard.SEARCH_COLUMNS
