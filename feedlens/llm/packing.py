"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are cut only where they exceed the sequence length.  Bins are filled
by minimum slack: the longest waiting piece opens a bin, and a subset-sum
search over the other waiting lengths, one bit per reachable total, finds the
fullest combination; it is removed and the next bin starts.

Each task packs the pieces it reads from a pool of bounded size.  The pool is
drawn down to half before more documents are read, so the hard-to-fit rest of
one pool is packed with the next; only a task's last sequence or two stay
partly empty.

Defined results for odd input: a null or empty text is a piece of the end id
alone; rows that share an id are packed separately and numbered from piece 0
each; an empty table gives no sequences; other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.word_tokens import WORD_BPE, WordIds, tokenizer_file

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Tokens that wait in a task's pool before sequences are made.
POOL_TOKENS = 1 << 23
_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def fullest(lengths: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as ``lengths`` says, with the largest sum within ``room``.

    Bit ``s`` of ``reach`` says that ``s`` can be made from the lengths seen so
    far; the search ends as soon as ``room`` itself can.
    """
    within = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in sorted(lengths, reverse=True):
        for _ in range(min(lengths[length], room // length)):
            grown = (reach | reach << length) & within
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Pool:
    """Waiting pieces by length."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self.pieces: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = {}

    def add(self, length: int, piece: tuple) -> None:
        self.pieces[length].append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.tokens += length

    def take(self, length: int) -> tuple:
        self.tokens -= length
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        return self.pieces[length].pop()

    def sequences(self, leave: int) -> Iterator[list[tuple]]:
        """Fill and remove bins until at most ``leave`` tokens wait."""
        while self.tokens > leave:
            longest = max(self.counts)
            bin_ = [self.take(longest)]
            bin_ += [self.take(n) for n in fullest(self.counts, self.capacity - longest)]
            yield bin_


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its ids and its place in a sequence.

    ``ids`` are little-endian 32-bit bytes.  Documents are dealt evenly over
    the tasks first, so the layout of the input files doesn't matter.
    """

    def rows(bins: Iterator[list[tuple]], numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
        out = []
        for bin_ in bins:
            number, offset = next(numbers), 0
            for doc_id, piece, start, ids in bin_:
                out.append((doc_id, piece, start, len(ids) // 4, ids, number, offset))
                offset += len(ids) // 4
            if len(out) > 4096:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = [f.split()[0] for f in _SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, words, end = Pool(capacity), WordIds(tokenizer_path), end_id.to_bytes(4, "little")
        numbers = iter(range(TaskContext.get().partitionId() << 36, 1 << 62))
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                ids = found.tobytes() + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    cut = ids[4 * start : 4 * (start + capacity)]
                    pool.add(len(cut) // 4, (doc_id, piece, start, cut))
                if pool.tokens > POOL_TOKENS:
                    yield from rows(pool.sequences(POOL_TOKENS // 2), numbers)
        yield from rows(pool.sequences(0), numbers)

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.hint("rebalance").mapInArrow(pack, _SCHEMA)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of the store's documents lies in the training sequences."""
    packed = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file(WORD_BPE))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
