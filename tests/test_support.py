"""Support tweets: answer times and analysis, on tweets made up for the test and on the stores."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics

import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import support
from feedlens.sources.ingest import OPERATOR_HANDLES

SCHEMA = "tweet_id long, author_id string, inbound boolean, created_at string, text string, in_response_to_tweet_id long"


def at(minute: float) -> str:
    return (dt.datetime(2026, 1, 31, 23) + dt.timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y")


def test_response_times_by_hand(spark):
    rows = [
        (1, "7", True, at(0), "@VoltaMobil no signal", None),
        (1, "7", True, at(5), "@VoltaMobil no signal", None),  # crawled again
        (10, "voltamobil", False, at(-3), "too early", 1),
        (11, "VOLTAMOBIL", False, at(4), "first", 1),
        (12, "VoltaMobil", False, at(9), "second", 1),
        (2, "8", True, at(10), "@VoltaMobil @SkyTelCare who helps?", None),
        (13, "SkyTelCare", False, at(10), "at once", 2),
        (3, "9", True, at(20), "@VoltaMobil again", None),
        (14, "VoltaMobil", False, at(29), "yes", 3),
        (14, "VoltaMobil", False, at(29), "yes", 3),
        (4, "9", True, at(70), "@VoltaMobilX not them, @voltamobil next month", None),
        (5, "9", True, "no time", "@VoltaMobil unreadable", None),
        (6, "9", True, at(30), "@VoltaMobil a follow-up", 1),
        (15, "9", True, at(1), "a customer's answer is no reply", 1),
    ]
    got = [tuple(r) for r in support.response_times(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [
        ("SkyTelCare", "2026-01", 1, 1, 100.0, 0.0),
        ("VoltaMobil", "2026-01", 3, 2, pytest.approx(200 / 3), 6.5),
        ("VoltaMobil", "2026-02", 1, 0, 0.0, None),
    ]


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_response_times_equal_a_python_count(spark, request, store):
    base = request.getfixturevalue(store)
    tweets = pd.read_parquet(os.path.join(base, "support_tweets.parquet"))
    times = pd.to_datetime(tweets.created_at, format="%a %b %d %H:%M:%S +0000 %Y", errors="coerce")
    tweets = tweets.assign(at=times).dropna(subset=["at"])
    replies = {}
    for r in tweets[~tweets.inbound].itertuples():
        if not pd.isna(r.in_response_to_tweet_id):
            replies.setdefault((r.author_id.lower(), int(r.in_response_to_tweet_id)), []).append(r.at)
    wanted = {}
    opening = tweets[tweets.inbound & tweets.in_response_to_tweet_id.isna()]
    for handle in OPERATOR_HANDLES:
        kept = opening[opening.text.str.contains(rf"@{handle}(?!\w)", flags=re.I)]
        for tweet_id, asked in kept.groupby("tweet_id")["at"].min().items():
            later = [t for t in replies.get((handle.lower(), tweet_id), []) if t >= asked]
            waits = wanted.setdefault((handle, asked.strftime("%Y-%m")), [])
            waits.append((min(later) - asked).total_seconds() / 60 if later else None)
    got = {(r.operator, r.month): r for r in jobs.support_response_times(spark, base).collect()}
    assert set(got) == set(wanted)
    for key, waits in wanted.items():
        answered = [w for w in waits if w is not None]
        assert (got[key].questions, got[key].answered) == (len(waits), len(answered))
        assert got[key].median_minutes == pytest.approx(statistics.median(answered)) if answered else got[key].median_minutes is None


def test_of_equal_tweets_the_earliest_stays(spark):
    rows = [
        (2, "7", True, at(1), "@VoltaMobil bill is wrong", None),
        (2, "7", True, at(0), "@VoltaMobil my bill is wrong", None),
        (3, "8", True, at(0), "@SkyTelCare my bill is wrong", None),
        (4, "8", True, at(0), "@SkyTelCare", None),
    ]
    got = support.cleaned_tweets(spark.createDataFrame(rows, SCHEMA)).collect()
    # Masked, tweets 2 and 3 are equal; unmasked, that to SkyTelCare is first.
    assert [(r.feedback_id, r.text) for r in got] == [("3", "<user> my bill is wrong")]
