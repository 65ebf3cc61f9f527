"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank among the ids of their block (0 = most frequent),
so common tokens fit into one byte.  Each value takes one to four data bytes; two bits
per value in a separate control stream say how many.  Control and data bytes
of a block are stored apart, which lets a reader find all value positions
with one table lookup per control byte and no branching.

A token folder is a Parquet dataset of blocks, each some neighbouring documents
with their own ranks: texts are encoded once, without a pass that counts ids
first, and any block can be read alone.  ``part`` numbers the range-partitioned
files, ``place`` counts the tokens of the part before the block, ``doc_ids`` and
``lengths`` say which documents follow one another, ``ids`` lists the ids by rank.

Defined results for odd input: a null text is encoded as empty and holds only
the end id; null document ids come first; rows with one id stay separate rows
side by side; an empty table gives readable files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.word_tokens import WORD_BPE, WordIds, tokenizer_file
from feedlens.session import scratch_path

END_ID = 1
#: Ids after which a block ends with its document.
BLOCK_IDS = 1 << 20

_LONGS = pa.list_(pa.int64())
_BLOCK = {
    "part": pa.int32(),
    "place": pa.int64(),
    "n_tokens": pa.int64(),
    "doc_ids": _LONGS,
    "lengths": _LONGS,
    "ids": pa.binary(),
    "control": pa.binary(),
    "data": pa.binary(),
}

_LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit values."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-values.size // 4) * 4, np.uint8)
    codes[: values.size] = size - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) < size[:, None]
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind ``pack``'s bytes, by table lookup."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _block(part: int, place: int, doc_ids: list[int | None], encoded: list[bytes]) -> pa.RecordBatch:
    """One row with the ids of some documents, coded by their ranks among themselves."""
    ids = np.frombuffer(b"".join(encoded), "<u4")
    times = np.bincount(ids)
    found = np.flatnonzero(times)
    by_rank = found[np.lexsort((found, -times[found]))].astype("<u4")
    rank_of = np.zeros(times.size, "<u4")
    rank_of[by_rank] = np.arange(by_rank.size)
    control, data = pack(rank_of[ids])
    lengths = [len(x) // ids.itemsize for x in encoded]
    row = (part, place, ids.size, doc_ids, lengths, by_rank.tobytes(), control, data)
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _BLOCK.values())], list(_BLOCK))


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Encode ``docs`` (doc_id, text) into a new token folder, in ascending id order."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_path), END_ID.to_bytes(4, "little")
        part, place, size, doc_ids, encoded = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                doc_ids.append(doc_id)
                encoded.append(ids.tobytes() + end)
                size += len(encoded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield _block(part, place, doc_ids, encoded)
                    place, size, doc_ids, encoded = place + size, 0, [], []
        if encoded:
            yield _block(part, place, doc_ids, encoded)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    blocks = ordered.mapInArrow(
        encode,
        "part int, place long, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "ids binary, control binary, data binary",
    )
    blocks.write.option("compression", "none").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token folder; ids are little-endian 32-bit bytes.

    ``start`` counts the ids of all documents before.  Only the token total of
    each file part, as many numbers as there are parts, passes the driver.
    """
    blocks = spark.read.parquet(folder)
    sums = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).toArrow()
    totals = np.zeros(max(sums["part"].to_pylist(), default=0) + 1, np.int64)
    totals[sums["part"].to_numpy()] = sums["n"].to_numpy()
    shipped = spark.sparkContext.broadcast(np.cumsum(totals) - totals)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            part, place, n, by_rank, control, data = (
                row[c][0].as_py() for c in ("part", "place", "n_tokens", "ids", "control", "data")
            )
            ids = np.frombuffer(by_rank, "<u4")[unpack(control, data, n)]
            lengths = row["lengths"].flatten()
            ends = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
            offsets = pa.py_buffer((ends * ids.itemsize).astype(np.int32))
            found = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
            start = pa.array(shipped.value[part] + place + ends[:-1], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].flatten(), start, lengths, found], ["doc_id", "start", "n_tokens", "ids"]
            )

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the store's documents to a token folder and sum up what it reads back."""
    folder = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{base}/documents.parquet"), folder, tokenizer_file(WORD_BPE))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
