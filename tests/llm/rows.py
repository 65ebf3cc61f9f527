"""Small document tables with odd rows: nulls, repeats, ties, long and empty texts, clashing columns."""

from __future__ import annotations

import random
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, batch int, kept string, size string, words string"


def multiset(rows) -> Counter:
    return Counter(map(repr, rows))


def texts(seed: int = 1, n: int = 40) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 30, 120]))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=60))
    near = made[1].split() + ["extra", "words"]
    return [*made, made[0], made[0], " ".join(near), f"start {passage} end", f"{passage} other", "é" * 70, "é" * 70,
            "", " \n\t", "a", "Same LINE\nSame LINE\n#$ 🙂 don't", "long " * 30_000, made[2].upper()]


def documents(spark, rows: list[str] | None = None):
    """Documents 0.. plus a null text, a null id and one row twice."""
    made = texts() if rows is None else rows
    pairs = [*enumerate(made), (9000, None), (None, made[0]), (9001, made[1]), (9001, made[1])] if made else []
    full = [(i, t, "en" if (i or 0) % 2 else None, None, len(t or ""), 7, "x", "y", None) for i, t in pairs]
    return spark.createDataFrame(full, SCHEMA)
