"""Support tweets as conversations, on tweets made up for the test and on the stores."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from feedlens.operators import links, support

SCHEMA = "tweet_id long, author_id string, inbound boolean, created_at string, text string, in_response_to_tweet_id long"


def test_components_of_chains_and_stars(spark):
    pairs = [(i + 1, i) for i in range(0, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = links.components(spark.createDataFrame(pairs, "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(1, 21)} | {(i, 100) for i in range(101, 130)}


def at(minute: int) -> str:
    return f"Sat Jan 31 23:{minute:02d}:00 +0000 2026"


def test_conversations_by_hand(spark):
    rows = [
        (5, "VoltaMobil", False, at(4), "a reply", 3),
        (3, "7", True, at(2), "no signal, call +49 170 1234567", None),
        (3, "7", True, at(2), "no signal, call +49 170 7654321", None),  # equal once masked
        (6, "7", True, at(4), "branches", 3),
        (6, "VoltaMobil", False, at(4), "crawled with another author", 3),
        (2, "7", True, "no time", "comes last, though smallest", 5),
        (20, "8", True, at(1), "replies to a tweet never collected", 1),
        (21, "9", True, at(0), "so does this", 1),
        (30, "8", True, at(9), "round", 31),
        (31, "8", True, at(8), "and round", 30),
        (40, "8", True, at(8), None, 40),
    ]
    got = support.conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    order = {}
    for r in sorted(got, key=lambda r: (r.conversation_id, r.position)):
        order.setdefault(r.conversation_id, []).append((r.position, r.tweet_id, r.operator))
    assert order == {
        2: [(1, 3, None), (2, 5, "VoltaMobil"), (3, 6, None), (4, 6, "VoltaMobil"), (5, 2, None)],
        20: [(1, 21, None), (2, 20, None)],
        30: [(1, 31, None), (2, 30, None)],
        40: [(1, 40, None)],
    }
    assert {r.text for r in got if r.tweet_id in (3, 40)} == {"no signal, call <phone>", ""}
    assert support.conversations(spark.createDataFrame([], SCHEMA)).count() == 0
