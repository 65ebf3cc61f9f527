"""Byte-level BPE encoding and decoding as a tree reduction.

The ids of a long byte run are the reduction of the ids of its halves under an
associative join.  A join re-encodes a window of tokens around the seam and
widens it until both ends of the window are stable: a BPE encoding is valid as
a whole exactly when every pair of neighbouring tokens is, that is when
encoding the two tokens' bytes together gives the same two tokens again.  So
once the first and last new token fit their outer neighbours, nothing further
out can change.  Decoding concatenates up the same tree.

Texts are first cut by the vocabulary's split pattern and each match is
encoded by itself; a worker remembers the ids of short matches.

Defined results for odd input: a null text is encoded as empty; an empty text
has no ids; repeated rows are encoded one by one; an empty table gives an
empty result; columns other than id and text are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.word_tokens import tokenizer_file

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
#: Split pattern of the rank files: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs up to this many bytes are leaves of the tree.
LEAF_BYTES = 32
REMEMBERED = 500_000
_ID = np.dtype("<u4")


class BytePairs:
    """Encoder and decoder for one table of mergeable ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.matches = regex.compile(pattern).findall
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.fits = lru_cache(maxsize=1 << 17)(self._fits)

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def leaf(self, run: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if run in ranks:
            return [ranks[run]]
        parts = [run[i : i + 1] for i in range(len(run))]
        pairs = [ranks.get(a + b, 1 << 32) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < 1 << 32:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 32)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 32)
        return [ranks[p] for p in parts]

    def _fits(self, left: int, right: int) -> bool:
        return self.leaf(self.bytes_of[left] + self.bytes_of[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the concatenated runs, from the ids of both."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = self.leaf(b"".join(map(self.bytes_of.__getitem__, left[a:] + right[:b])))
            if (not a or self.fits(left[a - 1], window[0])) and (b == len(right) or self.fits(window[-1], right[b])):
                return left[:a] + window + right[b:]
            width *= 2

    def run(self, run: bytes) -> list[int]:
        """Ids of one pattern match."""
        if len(run) <= LEAF_BYTES:
            return self.leaf(run) if run else []
        level = [self.leaf(run[i : i + LEAF_BYTES]) for i in range(0, len(run), LEAF_BYTES)]
        while len(level) > 1:
            odd = [level.pop()] if len(level) % 2 else []
            level = [self.join(a, b) for a, b in zip(level[::2], level[1::2])] + odd
        return level[0]

    def _ids(self, match: str) -> bytes:
        found = np.array(self.run(match.encode("utf-8", "replace")), _ID).tobytes()
        if len(match) <= LEAF_BYTES:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[match] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian 32-bit bytes."""
        known, ids = self.known.get, self._ids
        return b"".join([known(m) or ids(m) for m in self.matches(text)])

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes behind the ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder per worker process and file."""
    return BytePairs.from_file(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every text; ids are little-endian 32-bit bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [byte_pairs(ranks_path).encode(text or "") for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the decoded bytes as ``content``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = byte_pairs(ranks_path)
            found = [codec.decode(np.frombuffer(ids, _ID).tolist()) for ids in batch["ids"].to_pylist()]
            columns = [batch["doc_id"], batch["n_tokens"], batch["ids"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "content"])

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, content binary")


def document_byte_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the ids and of the decoded bytes of every document of the store."""
    path = tokenizer_file(BYTE_BPE)
    encoded = encode_documents(spark.read.parquet(f"{base}/documents.parquet"), path)
    return decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256")
    )
