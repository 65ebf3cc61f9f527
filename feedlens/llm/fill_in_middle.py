"""Fill-in-the-middle samples, cut out of texts that are stored in compressed frames.

A text is kept as a row of zstandard frames, each of which can be opened on its
own and knows how many units (words with the blanks before them) and characters
come before it.  The number of units, needed to draw the cuts, is known without
opening anything; finding a cut opens the one frame it lies in.  The rearranged
text is then read frame by frame, in its new order.  The frames can be stored
once and cut again with other seeds.

Defined results for odd input: null and empty texts have no units and stay
plain, and so does a text that holds one of the markers, since it couldn't be
put together again; blanks at the end are a unit of their own.  Cuts depend on
the seed and the id alone, so repeated rows get equal samples; a null id counts
as an empty one.  An empty table gives an empty result.  Only doc_id and text
are read.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Of 100 texts that can be rearranged: how many are, and how many of those start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

FRAME_BYTES = 1 << 16
FRAMES_SCHEMA = "n_units long, marked boolean, frames array<struct<units:long,chars:long,data:binary>>"
_FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: after every run of visible characters, and at the end of the text."""
    gap = _GAP[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def n_chars(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def frames_of(text: bytes, pack: zstandard.ZstdCompressor, size: int = FRAME_BYTES) -> tuple[int, list[dict]]:
    """(units, frames) of a text; frames hold whole units, about ``size`` bytes together."""
    ends = unit_ends(text)
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        last = min(int(np.searchsorted(ends, start + size)), len(ends) - 1)
        part = text[start : ends[last]]
        frames.append({"units": units, "chars": chars, "data": pack.compress(part)})
        start, units, chars = int(ends[last]), last + 1, chars + n_chars(part)
    return len(ends), frames


def text_frames(docs: DataFrame, size: int = FRAME_BYTES) -> DataFrame:
    """(doc_id, n_units, marked, frames) per document; ``marked`` texts hold a marker."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            texts = [value.as_py() or b"" for value in batch.column(1)]
            units, frames = zip(*(frames_of(text, pack, size) for text in texts)) if texts else ((), ())
            marked = [any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) for text in texts]
            columns = [batch.column(0), pa.array(units, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, _FRAMES)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_units", "marked", "frames"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").cast("binary")).mapInArrow(
        run, f"doc_id {id_type}, {FRAMES_SCHEMA}"
    )


class Place(NamedTuple):
    """A position in a framed text."""

    frame: int
    byte: int
    chars: int


class FramedText:
    """A text in frames, opened one frame at a time."""

    def __init__(self, frames: list[dict]) -> None:
        self._frames = frames
        self._unpack = zstandard.ZstdDecompressor()
        self._open: tuple[int, bytes] = (-1, b"")

    def _part(self, i: int) -> bytes:
        if self._open[0] != i:
            self._open = (i, self._unpack.decompress(self._frames[i]["data"]))
        return self._open[1]

    def start(self) -> Place:
        return Place(0, 0, 0)

    def after(self, units: int) -> Place:
        """The place after so many units; opens the frame it lies in."""
        if not units:
            return self.start()
        i = bisect_right(self._frames, units - 1, key=lambda frame: frame["units"]) - 1
        part = self._part(i)
        byte = int(unit_ends(part)[units - 1 - self._frames[i]["units"]])
        return Place(i, byte, self._frames[i]["chars"] + n_chars(part[:byte]))

    def between(self, a: Place, b: Place | None) -> Iterator[bytes]:
        """The text from one place to another, or to the end, frame by frame."""
        last = len(self._frames) - 1 if b is None else b.frame
        for i in range(a.frame, last + 1):
            end = b.byte if b is not None and i == b.frame else None
            yield self._part(i)[a.byte if i == a.frame else 0 : end]


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend on seed and id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


class Sample(NamedTuple):
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    parts: Iterator[bytes]


def rearranged(doc_id: object, units: int, marked: bool, frames: list[dict], seed: int = SEED) -> Sample:
    """One text as a sample; its parts are read as they are asked for."""
    text = FramedText(frames)
    one, other, cut, order = draws(seed, doc_id)
    if not units or marked or cut % 100 >= CUT_PERCENT:
        return Sample("plain", None, None, text.between(text.start(), None))
    a, b = (text.after(u) for u in sorted((one % (units + 1), other % (units + 1))))

    def parts(*pieces: tuple) -> Iterator[bytes]:
        for marker, start, end in pieces:
            yield marker
            yield from text.between(start, end)

    prefix, suffix, middle = (PREFIX, text.start(), a), (SUFFIX, b, None), (MIDDLE, a, b)
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    ordered = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
    return Sample(form, a.chars, b.chars - a.chars, parts(*ordered))


def restored(output: bytes, form: str) -> bytes:
    """The original text of a sample."""
    if form == "plain":
        return output
    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    one, rest = output[len(first) :].split(second, 1)
    other, middle = rest.split(MIDDLE, 1)
    prefix, suffix = (other, one) if form == "spm" else (one, other)
    return prefix + middle + suffix


_COMMON = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}


def _per_text(frames: DataFrame, seed: int, extra: dict, finish) -> DataFrame:
    """A row per text: id, units, form, lengths, and what ``finish`` makes of the sample."""
    names = ["doc_id", *_COMMON, *extra]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, units, marked, stored in zip(*(batch.column(i) for i in range(4))):
                sample = rearranged(doc_id.as_py(), units.as_py(), marked.as_py(), stored.as_py(), seed)
                rows.append((units.as_py(), *sample[:3], *finish(sample)))
            columns = zip(*rows) if rows else [[] for _ in names[1:]]
            arrays = [pa.array(c, t) for c, t in zip(columns, [*_COMMON.values(), *extra.values()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    id_type = frames.schema["doc_id"].dataType.simpleString()
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    fields = ", ".join(f"{name} {kinds[kind]}" for name, kind in (_COMMON | extra).items())
    return frames.select("doc_id", "n_units", "marked", "frames").mapInArrow(run, f"doc_id {id_type}, {fields}")


def samples(frames: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of framed texts."""
    whole = _per_text(frames, seed, {"output": pa.binary()}, lambda sample: [b"".join(sample.parts)])
    return whole.withColumn("output", F.col("output").cast("string"))


def sample_digests(frames: DataFrame, seed: int = SEED) -> DataFrame:
    """Like :func:`samples`, with digests of the output and of the text restored from it."""

    def digests(sample: Sample) -> list[str]:
        sha, output = hashlib.sha256(), bytearray()
        for part in sample.parts:
            sha.update(part)
            output += part
        return [sha.hexdigest(), hashlib.sha256(restored(bytes(output), sample.form)).hexdigest()]

    return _per_text(frames, seed, {"output_sha256": pa.string(), "restored_sha256": pa.string()}, digests)


def document_samples(spark: SparkSession, base: str) -> DataFrame:
    """A sample of every document of the store, as digests."""
    return sample_digests(text_frames(spark.read.parquet(f"{base}/documents.parquet")))
