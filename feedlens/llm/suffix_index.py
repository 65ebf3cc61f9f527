"""Suffix-array de-duplication with a logarithmic family of indexes.

Every byte of a document goes that lies in a string of ``MATCH`` bytes which
also starts in a document with a smaller id.  Documents are read as batches of
ascending id.  The suffixes of a batch are sorted by the fingerprint of their
first ``MATCH`` bytes, which is all that such a match needs, and scanned
against the sorted levels of all earlier batches; then the new array becomes a
level itself, and levels of like size merge, so there are never more than
logarithmically many.

The suffixes are dealt over index shards by an *anchor*: the smallest hashed
16-byte string within the first ``MATCH`` bytes.  Equal strings have equal
anchors, so they meet in one shard, and neighbouring suffixes mostly share an
anchor, so they travel together as one short piece of text.  A first, compact
exchange of anchor hashes finds those that occur in more than one document;
only text around these is exchanged at all.  A batch sends a repeated piece
once, so a passage in a third of all documents is no burden for its shard.

Defined results for odd input: a null text counts as empty and stays null when
nothing is removed; matches are judged on the input, not on what is left; rows
with one id count as one document, whose repeats stay; a null id is smaller
than all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.shingles import mixed

MATCH = 50
_ANCHOR = 16
_PLACE_BITS = 20
_SLICE = (1 << _PLACE_BITS) - 1
_PLACE = np.uint64(_SLICE)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)
_TABLES: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or _TABLES["up"].size < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, _SLICE + 1), base, np.uint64)
            table[0] = 1
            _TABLES[name] = np.multiply.accumulate(table)
    return _TABLES["up"], _TABLES["down"]


def _sums(data: np.ndarray) -> np.ndarray:
    up, _ = _powers(data.size + 1)
    return np.r_[np.uint64(0), np.cumsum(_BYTES[data] * up[: data.size])]


def _fingerprints(sums: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes that start at ``at`` (default: everywhere)."""
    _, down = _powers(sums.size)
    if at is None:
        return mixed((sums[length:] - sums[:-length]) * down[: sums.size - length])
    return mixed((sums[at + length] - sums[at]) * down[at])


class Runs(NamedTuple):
    """Stretches of neighbouring suffixes with one anchor, in text order."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    data: np.ndarray
    at: np.ndarray
    sums: np.ndarray


def _slices(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, offset, bytes) in lists of bounded size; long texts are cut with full overlap."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - MATCH + 1), _SLICE - MATCH):
            part = text[offset : offset + _SLICE - 1]
            if size + len(part) > _SLICE:
                yield held
                held, size = [], 0
            if len(part) >= MATCH:
                held.append((row, offset, part))
                size += len(part)
    if held:
        yield held


def _runs(texts: list[bytes]) -> Iterator[Runs]:
    for parts in filter(None, _slices(texts)):
        rows, offsets, strings = zip(*parts)
        lengths = np.array([len(s) for s in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        sums = _sums(data)
        hashes = _fingerprints(sums, _ANCHOR)
        # Sliding minimum over the anchors of a suffix; the place breaks ties.
        low = (hashes & ~_PLACE) | np.arange(hashes.size, dtype=np.uint64)
        width, wanted = 1, MATCH - _ANCHOR + 1
        while 2 * width <= wanted:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < wanted:
            low = np.minimum(low[: width - wanted], low[wanted - width :])
        ends = np.cumsum(lengths)
        at = np.flatnonzero(np.arange(low.size) + MATCH <= np.repeat(ends, lengths)[: low.size])
        place = (low[at] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)])
        part = np.searchsorted(ends, at[first], side="right")
        yield Runs(
            hashes[place[first]],
            np.array(rows)[part],
            at[first] - (ends - lengths)[part] + np.array(offsets)[part],
            np.diff(np.r_[first, at.size]),
            data,
            at[first],
            sums,
        )


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each of the stretches."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _shards(anchors: np.ndarray, shards: int) -> np.ndarray:
    return ((anchors & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64)


def _in_order(docs: pa.Table) -> tuple[pa.Table, list[bytes], np.ndarray]:
    """Rows by id and text, their texts, and the first row with the same id for each."""
    ids, texts = docs["doc_id"].to_pylist(), docs["text"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i] or ""))
    owner = np.arange(len(ids))
    for i in range(1, len(ids)):
        if ids[order[i]] == ids[order[i - 1]]:
            owner[i] = owner[i - 1]
    return docs.take(pa.array(order, pa.int64())), [(texts[i] or "").encode("utf-8", "replace") for i in order], owner


def _repeated(anchors: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors, and whether each belongs to more than one owner."""
    if not anchors.size:
        return anchors, np.empty(0, bool)
    order = np.argsort(anchors, kind="stable")
    anchors, owners = anchors[order], owners[order]
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return anchors[first], np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)


class Levels:
    """Sorted fingerprint arrays of falling size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``suffixes`` are in any level."""
        found = np.zeros(suffixes.size, bool)
        for level in self.levels:
            found |= level[np.minimum(np.searchsorted(level, suffixes), level.size - 1)] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Make sorted, new ``suffixes`` a level; merge while the one before is not twice as large."""
        while suffixes.size and self.levels and self.levels[-1].size < 2 * suffixes.size:
            suffixes = np.sort(np.concatenate([self.levels.pop(), suffixes]), kind="stable")
        if suffixes.size:
            self.levels.append(suffixes)


def _joined(arrays: list[np.ndarray], kind: str) -> bytes:
    return np.concatenate([np.empty(0, kind), *arrays]).astype(kind).tobytes()


def _anchor_hashes(docs: pa.Table, shards: int) -> pa.Table:
    """The distinct anchors of a batch, as 32-bit hashes per shard."""
    _, texts, _ = _in_order(docs)
    anchors = np.unique(np.concatenate([np.empty(0, np.uint64), *(r.anchor for r in _runs(texts))]))
    shard = _shards(anchors, shards)
    found = [np.unique(anchors[shard == s] >> np.uint64(32)).astype("<u4").tobytes() for s in range(shards)]
    batch = docs["batch"][0].as_py()
    return pa.table({"shard": pa.array(range(shards), pa.int32()), "batch": pa.array([batch] * shards, pa.int32()), "hashes": pa.array(found, pa.binary())})


def _shared_hashes(batches: pa.Table) -> pa.Table:
    """For each batch, those of its anchor hashes that other batches have too."""
    arrays = [np.frombuffer(x, "<u4") for x in batches["hashes"].to_pylist()]
    hashes, n = np.unique(np.concatenate(arrays), return_counts=True)
    shared = hashes[n > 1]
    found = [np.intersect1d(a, shared, assume_unique=True).tobytes() for a in arrays]
    return pa.table({"batch": batches["batch"], "shard": batches["shard"], "hashes": pa.array(found, pa.binary())})


def _pieces(docs: pa.Table, shared: pa.Table, shards: int) -> pa.Table:
    """Text around the anchors that more than one document has, per shard."""
    names = ["shard", "batch", "rows", "owners", "starts", "counts", "bytes"]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    if not docs.num_rows:
        return pa.table({n: pa.array([], k) for n, k in zip(names, kinds)})
    _, texts, owner = _in_order(docs)
    runs = list(_runs(texts))
    none = np.empty(0, np.uint64)
    anchors, several = _repeated(
        np.concatenate([none, *(r.anchor for r in runs)]), np.concatenate([none, *(owner[r.row] for r in runs)])
    )
    elsewhere = np.zeros(anchors.size, bool)
    shard = _shards(anchors, shards)
    for s, hashes in zip(shared["shard"].to_pylist(), shared["hashes"].to_pylist()):
        mine = np.flatnonzero(shard == s)
        elsewhere[mine] = np.isin((anchors[mine] >> np.uint64(32)).astype("<u4"), np.frombuffer(hashes, "<u4"))
    wanted = anchors[several | elsewhere]
    out: list[dict[str, list]] = [{n: [] for n in names[2:]} for _ in range(shards)]
    seen: dict[int, int] = {}
    for r in runs:
        keep = np.flatnonzero(np.isin(r.anchor, wanted))
        # The first and the last suffix of a stretch cover all of its bytes.
        edges = _fingerprints(r.sums, MATCH, r.at[keep]) * np.uint64(3) + _fingerprints(r.sums, MATCH, r.at[keep] + r.count[keep] - 1)
        owners = owner[r.row[keep]]
        first = np.array([seen.setdefault(e, o) for e, o in zip(edges.tolist(), owners.tolist())], np.int64)
        again = first != owners
        shard = _shards(r.anchor[keep], shards)
        # A repeat of an earlier document's stretch only says so: it has no text.
        for s in np.unique(shard):
            for repeat in (False, True):
                mine = keep[(shard == s) & (again == repeat)]
                if not mine.size:
                    continue
                part = out[s]
                part["rows"].append(r.row[mine])
                part["owners"].append(owner[r.row[mine]])
                part["starts"].append(r.start[mine])
                part["counts"].append(r.count[mine] + 64 * repeat)
                if not repeat:
                    part["bytes"].append(r.data[_ragged(r.at[mine], r.count[mine] + MATCH - 1)])
    types = {"rows": "<u4", "owners": "<u4", "starts": "<u4", "counts": "u1", "bytes": "u1"}
    columns = {n: pa.array([_joined(part[n], kind) for part in out], pa.binary()) for n, kind in types.items()}
    batch = docs["batch"][0].as_py()
    return pa.table({"shard": pa.array(range(shards), pa.int32()), "batch": pa.array([batch] * shards, pa.int32()), **columns})


def _matches(pieces: pa.Table) -> pa.Table:
    """Stretches of each batch that start in documents with a smaller id."""
    index, found = Levels(), []
    for piece in sorted(pieces.to_pylist(), key=lambda p: p["batch"]):
        rows, owners, starts = (np.frombuffer(piece[n], "<u4").astype(np.int64) for n in ("rows", "owners", "starts"))
        counts = np.frombuffer(piece["counts"], "u1").astype(np.int64)
        repeat = counts >= 64
        spans = [np.stack([rows[repeat], starts[repeat], starts[repeat] + counts[repeat] - 65 + MATCH])]
        rows, owners, starts, counts = (x[~repeat] for x in (rows, owners, starts, counts))
        if rows.size:
            lengths = counts + MATCH - 1
            at = _ragged(np.cumsum(lengths) - lengths, counts)
            suffixes = _fingerprints(_sums(np.frombuffer(piece["bytes"], np.uint8)), MATCH, at)
            owner = np.repeat(owners, counts)
            order = np.lexsort((owner, suffixes))
            array = suffixes[order]
            first = np.flatnonzero(np.r_[True, array[1:] != array[:-1]])
            group = np.repeat(np.arange(first.size), np.diff(np.r_[first, array.size]))
            old = index.scan(array[first])
            gone = np.empty(array.size, bool)
            gone[order] = old[group] | (owner[order] > owner[order][first][group])
            index.add(array[first][~old])
            row, start = np.repeat(rows, counts)[gone], _ragged(starts, counts)[gone]
            if row.size:
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])
                last = np.r_[new[1:], row.size] - 1
                spans.append(np.stack([row[new], start[new], start[last] + MATCH]))
        found.append((piece["batch"], np.hstack(spans).astype("<u4").tobytes()))
    return pa.table({"batch": pa.array([b for b, _ in found], pa.int32()), "spans": pa.array([s for _, s in found], pa.binary())})


def _cut(docs: pa.Table, matches: pa.Table) -> pa.Table:
    """Rows with the union of their spans and the bytes outside of it."""
    ordered, texts, _ = _in_order(docs)
    none = np.empty((3, 0), "<u4")
    spans = np.hstack([none, *(np.frombuffer(x, "<u4").reshape(3, -1) for x in matches["spans"].to_pylist())]).astype(np.int64)
    spans = spans[:, np.lexsort((spans[1], spans[0]))]
    bounds = np.searchsorted(spans[0], np.arange(len(texts) + 1))
    removed, kept = [], []
    for i, text in enumerate(texts):
        union: list[list[int]] = []
        for start, end in spans[1:, bounds[i] : bounds[i + 1]].T.tolist():
            if union and start <= union[-1][1]:
                union[-1][1] = max(union[-1][1], end)
            else:
                union.append([start, end])
        edges = [0, *(x for span in union for x in span), len(text)]
        removed.append([{"start": a, "end": b} for a, b in union])
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return ordered.drop_columns(["batch"]).append_column("removed", pa.array(removed, span)).append_column("kept", pa.array(kept, pa.binary()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed`` (byte spans, ascending) and ``kept`` (the other bytes).

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, but
    ``batch``, ``removed`` and ``kept`` are replaced.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("batch", "removed", "kept")
    at = [i / (2 * shards) for i in range(1, 2 * shards)]
    bounds = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), at, 100 * shards)).first()[0] or []
    edges = sorted(set(bounds))
    number = F.size(F.filter(F.lit(edges or [0]).cast("array<long>"), lambda x: x <= F.col("doc_id")))
    batched = docs.withColumn("batch", F.when(F.col("doc_id").isNull(), 0).otherwise(number).cast("int"))

    by_batch = lambda df: df.groupBy("batch")
    hashes = by_batch(batched).applyInArrow(lambda t: _anchor_hashes(t, shards), "shard int, batch int, hashes binary")
    shared = hashes.groupBy("shard").applyInArrow(_shared_hashes, "batch int, shard int, hashes binary")
    pieces = by_batch(batched).cogroup(by_batch(shared)).applyInArrow(
        lambda t, s: _pieces(t, s, shards),
        "shard int, batch int, rows binary, owners binary, starts binary, counts binary, bytes binary",
    )
    matches = pieces.groupBy("shard").applyInArrow(_matches, "batch int, spans binary")
    added = StructType.fromDDL("removed array<struct<start:long,end:long>>, kept binary")
    schema = StructType([*docs.schema, *added])
    return by_batch(batched).cogroup(by_batch(matches)).applyInArrow(_cut, schema)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, all columns and rows kept.

    Characters that a cut has split go as a whole.
    """

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda content: content.decode("utf-8", "ignore"))

    # Numbered names, so that no column can clash with those that are added.
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = remove_repeats(docs.withColumnsRenamed(others))
    rest = F.when(F.col("text").isNotNull(), readable("kept"))
    return cut.select(*(F.col(others.get(c, c)).alias(c) if c != "text" else rest.alias("text") for c in docs.columns))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is removed from every document of the store, and a digest of the rest."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + length).alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
