"""Conversation repair against a search over all cheap edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from feedlens.llm import conversation_repair as repair
from tests.llm.rows import multiset

GOOD = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list]:
    """The first good result of a search by cost and then by edits."""
    found = faults(turns)
    heap = [(0, "", 0, (), "")]
    while True:
        cost, edits, at, result, roles = heapq.heappop(heap)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, edits, list(result)
        step = lambda price, edit, taken, *turn: heapq.heappush(
            heap, (cost + price, edits + edit, at + taken, (*result, *turn), roles + "".join(t[0][:1] or "?" for t in turn))
        )
        if cost < 30 and not re.search("ss|uu|aa|us|as|[^sua]", roles):
            for role in ("user", "assistant"):
                step(2, "I", 0, (role, ""))
            if at < len(turns):
                step(3, "D", 1)
                if found[at] not in ("blank", "duplicate"):
                    late = found[at] == "truncated"
                    step(late, "K", 1, turns[at])
                    for role in ("user", "assistant"):
                        step(2 + late, "R", 1, (role, turns[at][1]))


def expected(rows: list[tuple]) -> tuple:
    rows = [(turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [(role, text) for _, role, text in rows]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, result = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    return gaps, *counts, illegal, cost, audit, digest


def conversations(seed: int, n: int) -> dict:
    rng = random.Random(seed)
    texts = ["Is it on?", "Yes.", "so we", " \n", "", "Done! ", None, "größer?"]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", ""]
    made = {}
    for conv_id in range(n):
        turn = lambda i: (rng.choice([i, i, i, i + 1, None]), rng.choice(roles), rng.choice(texts))
        made[conv_id] = [turn(i) for i in range(rng.randint(1, 6))]
    return made | {None: [(0, "user", "Hello?"), (1, "assistant", "Hello.")]}


def table(spark, made: dict):
    return spark.createDataFrame([(c, *turn, "x", 1) for c, turns in made.items() for turn in turns], SCHEMA)


def test_repairs_equal_a_full_search(spark):
    made = conversations(3, 150)
    turns = table(spark, made)
    got = repair.repair_report(turns, spark.createDataFrame([(0,), (777,)], "conv_id long").union(turns.select("conv_id")))
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    wanted = [(c, *expected(turns)) for c, turns in made.items()] + [(777, *nothing)]
    assert multiset(map(tuple, got.collect())) == multiset(wanted)


def test_repaired_turns(spark):
    made = {1: [(0, "user", "One?"), (1, "user", "Two?"), (2, "assistant", "Both.")], 2: [(0, "user", "")]}
    got = sorted(map(tuple, repair.repaired_turns(table(spark, made)).collect()))
    _, _, result = cheapest([turn[1:] for turn in made[1]])
    assert got == [(1, i, *turn) for i, turn in enumerate(result)]


def test_one_very_long_conversation_and_none(spark):
    turns = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text"
    )
    report = repair.repair_report(turns).first()
    assert (report.cost, report.audit, report.gaps) == (0, "K" * 60_000, 0)
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_endings_are_shared():
    endings = repair.Endings()
    endings.cheapest("suaua")
    before = len(endings)
    endings.cheapest("uaua")
    assert len(endings) == before
