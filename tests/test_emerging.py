"""Emerging complaint terms against counting month by month in Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from feedlens import jobs
from feedlens.operators import emerging


def by_hand(rows) -> dict:
    """``rows``: (month, is_complaint, clean_text)."""
    texts = defaultdict(list)
    for month, is_complaint, text in rows:
        texts[month] += [text] if is_complaint == 1 else []
    counts = {}
    for month, docs in texts.items():
        found = Counter()
        for text in docs:
            words = re.findall(r"\w\w+", text or "")
            found.update({*words, *map(" ".join, zip(words, words[1:]))})
        counts[month] = found
    wanted, months = {}, sorted(texts)
    for before, month in zip(months, months[1:]):
        m, n = len(texts[before]), len(texts[month])
        for term, c in counts[month].items():
            b = counts[before][term]
            p = (b + c) / (m + n)
            if c < 3 or not m or p == 1:
                continue
            z = (c / n - b / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m))
            if z > 3:
                wanted[month, term] = (b, c, pytest.approx(z))
    return wanted


def compare(frame) -> dict:
    got = {(r.feedback_month, r.term): (r.previous_docs, r.current_docs, r.z_score) for r in emerging.emerging_terms(frame).collect()}
    rows = frame.select("feedback_month", "is_complaint", "clean_text").collect()
    assert got == by_hand(rows)
    return got


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_terms_of_the_stores(spark, request, store):
    assert compare(jobs.analysed_frame(spark, request.getfixturevalue(store)))


def test_new_terms_repeats_and_months_without_complaints(spark):
    old = [("2025-01", 1, "slow slow line")] * 40 + [("2025-01", 0, "dead router")] * 9
    new = [("2025-03", 1, "slow line")] * 30 + [("2025-03", 1, "dead router router")] * 10 + [("2025-03", 1, None)]
    quiet = [("2025-04", 0, "fine")] + [("2025-05", 1, "lost parcel")] * 5
    frame = spark.createDataFrame(old + new + quiet, "feedback_month string, is_complaint int, clean_text string")
    assert set(compare(frame)) == {("2025-03", t) for t in ("dead", "router", "dead router", "router router")}
