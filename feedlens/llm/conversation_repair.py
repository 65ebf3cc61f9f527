"""Repair of conversations so that their turns alternate, at the least cost.

A conversation should hold an optional system turn and then one or more pairs
of a user and an assistant turn.  Turns can be kept, given another role,
deleted or inserted; blank and duplicate turns have to go.  What matters for
the choice is one letter per turn, its role and fault, so conversations are
first written as such signatures.

Signatures that end alike share their ending: read from the end, they form an
acyclic automaton in which every node stands for one ending.  The cheapest
edits for an ending are worked out once per node and state of the turn grammar,
for all conversations that lead there.  Spark sorts the distinct signatures by
their endings, so those that share many nodes meet in one task.

The turns themselves pass each task as a sorted stream, their edits ahead of
them.  A conversation of any length takes no more memory than its edits.

Defined results for odd input: a null role or text counts as one blank; turns
are taken by number, nulls first, equal numbers by role and text; a null
conversation id is a conversation like others; an empty table gives an empty
result.  Columns other than conv_id, turn, role and text aren't read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import computed_once

_GAPS = " \t\n\x0b\x0c\r"

# Grammar: the state after reading a role's initial in a state.  A conversation may end in START or ANSWERED.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The role that a turn can be given, or be inserted with, in each state.
DUE = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
ROLES = {"u": b"user", "a": b"assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1


class Endings:
    """The automaton of signature endings with the cheapest edits of each.

    A signature has a letter per turn: s, u, a, or o for any other role, in
    upper case when the turn is truncated; b or d where it has to be deleted.
    """

    def __init__(self) -> None:
        # A node: the node after its first turn, and per state (cost, edit, state after the edit).
        finish = [(0, "", START), None, None, (0, "", ANSWERED)]
        self._nodes = [(0, self._with_inserts(finish))]
        self._ids: dict[tuple[str, int], int] = {}

    @staticmethod
    def _with_inserts(plans: list) -> list:
        # An insertion leads to a cheaper state, so three passes settle all states.
        for _ in range(3):
            for state, plan in enumerate(plans):
                after = NEXT[state, DUE[state]]
                if plans[after] is not None:
                    inserted = (INSERT + plans[after][0], "I", after)
                    plans[state] = inserted if plan is None else min(plan, inserted)
        return plans

    def _plans(self, turn: str, rest: list) -> list:
        plans = []
        for state in range(4):
            options = [(DELETE + rest[state][0], "D", state)]
            if turn not in "bd":
                penalty = TRUNCATED if turn.isupper() else 0
                kept, rerole = NEXT.get((state, turn.lower())), NEXT[state, DUE[state]]
                options.append((REROLE + penalty + rest[rerole][0], "R", rerole))
                if kept is not None:
                    options.append((penalty + rest[kept][0], "K", kept))
            # Equal costs: the edit that comes first in the alphabet.
            plans.append(min(options))
        return self._with_inserts(plans)

    def cheapest(self, signature: str) -> tuple[int, str]:
        """(cost, edits in order) of a signature; ties go to the first in the alphabet."""
        node = 0
        for turn in reversed(signature):
            known = self._ids.get((turn, node))
            if known is None:
                known = self._ids[turn, node] = len(self._nodes)
                self._nodes.append((node, self._plans(turn, self._nodes[node][1])))
            node = known
        state, edits = START, []
        cost = self._nodes[node][1][START][0]
        while True:
            after, plans = self._nodes[node]
            _, edit, state = plans[state]
            if not edit:
                return cost, "".join(edits)
            edits.append(edit)
            node = node if edit == "I" else after

    def __len__(self) -> int:
        return len(self._nodes)


#: An automaton this large is given up for a new one, which costs time but changes no result.
_MAX_NODES = 500_000


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    for batch in batches:
        signatures = batch.column(0).to_pylist()
        solved = []
        for signature in signatures:
            if len(endings) > _MAX_NODES:
                endings = Endings()
            solved.append(endings.cheapest(signature))
        costs, edits = zip(*solved) if solved else ((), ())
        columns = [batch.column(0), pa.array(costs, pa.int64()), pa.array(edits, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "cost", "audit"])


def _tagged(turns: DataFrame) -> DataFrame:
    """Turns with what orders them and the letter that stands for them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumns(
        {"lead": F.substring("text", 1, 32), "digest": F.sha2("text", 256)}
    )
    initial = F.substring("role", 1, 1)
    core = F.rtrim(F.col("text"), F.lit(_GAPS))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    complete = F.right(core, F.lit(1)).isin(".", "!", "?")
    return rows.withColumns(
        {"initial": initial, "letter": F.when(core == "", "b").when(complete, letter).otherwise(F.upper(letter))}
    )


#: Ascending, nulls first.
_ORDER = ["turn", "role", "lead", "digest"]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``most`` bytes of text."""
    held, size = [], 0
    make = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size > most:
            yield make()
            held, size = [], 0
    if held:
        yield make()


def _arrow_schema(turns: DataFrame, columns: str) -> tuple:
    """(Spark schema, Arrow schema) of the conversation id and further columns."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = turns.select("conv_id").limit(0).selectExpr("conv_id", *columns.split(", ")).schema
    return schema, to_arrow_schema(schema)


def signatures(turns: DataFrame) -> DataFrame:
    """(conv_id, signature, gaps, illegal) per conversation.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours that may not follow each other.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    tagged = _tagged(turns).drop("text")
    repeated = (F.row_number().over(seen) > 1) & (F.col("letter") != "b")
    slim = tagged.withColumn("letter", F.when(repeated, "d").otherwise(F.col("letter")))
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    schema, arrow = _arrow_schema(
        turns, "'' AS signature, CAST(0 AS BIGINT) AS gaps, CAST(0 AS BIGINT) AS illegal"
    )

    def one(conv_id, rows: Iterable[tuple]) -> tuple:
        letters, numbers, illegal, before = [], 0, 0, None
        first = last = None
        for _, turn, initial, letter in rows:
            letters.append(letter)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        return conv_id, "".join(letters), gaps, illegal

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches((one(*conversation) for conversation in conversations), arrow)

    return ordered.select("conv_id", F.col("turn").cast("long"), "initial", "letter").mapInArrow(run, schema)


def plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, illegal, signature, cost, audit): the cheapest edits of each conversation.

    ``audit`` has a letter per edit: K keep, R give another role, D delete,
    I insert.
    """
    found = computed_once(signatures(turns))
    distinct = found.select("signature").distinct()
    solved = distinct.repartitionByRange(F.reverse("signature")).mapInArrow(
        _solve, "signature string, cost long, audit string"
    )
    return found.join(solved, "signature").select("conv_id", "gaps", "illegal", "signature", "cost", "audit")


def _edited(audit: str, turns: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """(role, text) of the turns after the edits."""
    state = START
    for edit in audit:
        role, text = (b"", b"") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1].decode() if edit == "K" else DUE[state]
        state = NEXT[state, initial]
        yield (role if edit == "K" else ROLES[initial]), text


_PLAN = ["gaps", "illegal", "signature", "cost", "audit"]


def _streamed(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """Each conversation's plan and then its turns in order, all in one partition."""
    ahead = planned.withColumns({c: F.lit(None).cast("string") for c in ("role", "text", "lead", "digest")})
    ahead = ahead.withColumn("turn", F.lit(None).cast("long"))
    rows = _tagged(turns).drop("initial", "letter").withColumn("turn", F.col("turn").cast("long"))
    both = ahead.unionByName(rows, allowMissingColumns=True)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
        .select("conv_id", *_PLAN, F.col("role").cast("binary"), F.col("text").cast("binary"))
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the conversations after their cheapest repair."""
    schema, arrow = _arrow_schema(turns, "CAST(0 AS BIGINT) AS position, X'' AS role, X'' AS text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                audit = next(rows)[5]
                for position, turn in enumerate(_edited(audit, (row[-2:] for row in rows))):
                    yield conv_id, position, *turn

        yield from _batches(repaired(), arrow)

    texts = {c: F.col(c).cast("string") for c in ("role", "text")}
    return _streamed(turns, plans(turns)).mapInArrow(run, schema).withColumns(texts)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and edits per conversation, and a digest of the repaired turns.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256 (of ``role:text`` lines).  ``conversations`` may name more
    ids, which have no turns; they get zeros, no edits and the digest of nothing.
    """
    schema, arrow = _arrow_schema(
        turns,
        "CAST(0 AS BIGINT) AS gaps, CAST(0 AS BIGINT) AS illegal, '' AS signature, CAST(0 AS BIGINT) AS cost, "
        "'' AS audit, '' AS repaired_sha256",
    )

    def digest(turns: Iterator[tuple[bytes, bytes]]) -> str:
        sha = hashlib.sha256()
        for i, (role, text) in enumerate(turns):
            sha.update(b"\n" * (i > 0) + role + b":")
            sha.update(text)
        return sha.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                plan = next(rows)[1:6]
                yield conv_id, *plan, digest(_edited(plan[4], (row[-2:] for row in rows)))

        yield from _batches(reports(), arrow)

    done = _streamed(turns, plans(turns)).mapInArrow(run, schema)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        done = ids.join(done, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    letters = F.coalesce("signature", F.lit(""))
    among = lambda some: (F.length(letters) - F.length(F.translate(letters, some, ""))).cast("long")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return done.select(
        "conv_id",
        zero("gaps"),
        among("b").alias("blank"),
        among("d").alias("duplicate"),
        among("SUAO").alias("truncated"),
        zero("illegal"),
        zero("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
