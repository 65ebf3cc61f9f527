"""Text analytics checked against plain-Python counting on the same documents."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from feedlens import jobs


def _docs(base):
    f = pd.read_parquet(os.path.join(base, "feedback.parquet"))
    a = pd.read_parquet(os.path.join(base, "feedback_analysis.parquet"))
    e = f.merge(a, on="feedback_id")
    e = e[e.is_complaint == 1]
    return dict(zip(e.feedback_id, e.clean_text.fillna("")))


def test_topic_labels(spark, sf001):
    topics = pd.read_parquet(os.path.join(sf001, "topics.parquet"))
    exp = {}
    for r in topics.itertuples():
        kept = []
        for term in r.top_terms.split(", "):
            if len(kept) == 3:
                break
            if not any(set(term.split(" ")) & set(k.split(" ")) for k in kept):
                kept.append(term)
        exp[r.topic_id] = " / ".join(kept)
    got = {r.topic_id: r.derived_label for r in jobs.topic_label_from_terms(spark, sf001).collect()}
    assert got == exp


def _joins(frame):
    return re.findall(r"\w*Join\b", frame._jdf.queryExecution().executedPlan().toString())


def test_no_task_holds_the_whole_analysis(spark, sf0001):
    # A broadcast of the stored analysis would grow with it in every task.
    joins = _joins(jobs.complaint_documents(spark, sf0001))
    assert joins and set(joins) == {"ShuffledHashJoin"}
