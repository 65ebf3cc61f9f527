"""Benchmark windows in documents against a search of every window in every document."""

from __future__ import annotations

import hashlib
import re

from feedlens.llm import decontamination
from tests.llm.rows import documents, multiset

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def by_hand(text: str | None, items: list[tuple]) -> tuple:
    doc, hit, found = words(text), set(), set()
    places = {}
    for n in range(1, 11):
        for i in range(len(doc) - n + 1):
            places.setdefault(tuple(doc[i : i + n]), []).append(i)
    for item_id, item in items:
        item = words(item)
        n = min(10, len(item))
        for i in range(len(item) - n + 1) if n else ():
            for start in places.get(tuple(item[i : i + n]), ()):
                hit.update(range(start, start + n))
                found.add(str(item_id))
    names = ",".join(sorted(found))
    return len(doc), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def check(spark, docs, items: list[tuple]) -> list:
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    got = decontamination.find_items(docs, table).collect()
    wanted = [(r.doc_id, *by_hand(r.text, items)) for r in docs.collect()]
    assert multiset(map(tuple, got)) == multiset(wanted)
    return got


def test_hits_equal_a_full_search(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    long = [t for t in texts.values() if t and len(words(t)) >= 30]
    passage = " ".join(words(long[0])[5:19])
    items = [
        (2, passage),
        (10, passage.upper().replace(" ", " - ")),
        (3, "unseen " + " ".join(words(long[1])[:9])),
        (4, " ".join(words(long[2])[-25:]) + " and more"),
        (5, None),
        (6, " ?! "),
        (7, "long " * 12),
    ]
    got = check(spark, docs, items)
    assert {r.n_items for r in got} >= {0, 1, 2}


def test_short_items_and_letters_beyond_ascii(spark):
    texts = ["Straße ΑΣ'Β in GROSS", "strasse ας", "a b a b a b", "a", "", None, "x\0y İstanbul K"]
    items = [(1, "straße"), (2, "ΑΣ"), (3, "a B"), (4, "STRASSE"), (5, "y İSTANBUL"), (6, "k"), (None, "gross"), (1, "b a b a")]
    named = [i for i in items if i[0] is not None]
    check(spark, documents(spark, texts), named)


def test_empty_tables(spark):
    assert not any(r.contaminated for r in check(spark, documents(spark, ["some words", "more"]), []))
    assert check(spark, documents(spark, []), [(1, "some words")]) == []
