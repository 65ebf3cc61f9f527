"""Language identification with error-correcting output codes.

Every language gets a binary codeword.  One binary classifier per code bit
reads hashed byte trigrams of the whole text and tells the languages with a 1
from those with a 0; the language whose codeword has the smallest weighted
loss over all bits wins, so single wrong bits are corrected.  A document whose
two nearest codewords are almost equally far is flagged ``ambiguous``.

The classifiers are log-odds of trigram frequencies, counted over all labelled
training rows in one aggregated pass; only ``languages x BUCKETS`` counts
reach the driver, whatever the size of the corpus.

Defined results for odd input: a text that is null or has no letter is
``und`` with score 0; so is every text when nothing is labelled; with a single
learned language every other text gets it.  Rows with a null id or label
are predicted but never learned from.  Repeated rows are predicted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Languages up to which every useful split of them becomes a code bit.
EXHAUSTIVE_LANGUAGES = 5
#: Difference of the two smallest losses below which a prediction is ambiguous.
AMBIGUOUS_GAP = 0.1
#: How fast a classifier's margin saturates in the logistic loss.
SHARPNESS = 4.0
_CHUNK = 1 << 20


class CodeModel(NamedTuple):
    """Codewords (+1/-1) per language and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray


def _byte_classes() -> np.ndarray:
    """Lower-case letters as they are, all other ASCII as one gap, the rest unchanged."""
    table = np.arange(256, dtype=np.uint32)
    for b in range(128):
        c = chr(b).lower()
        table[b] = ord(c) if c.isalpha() else 32
    return table


_CLASSES = _byte_classes()


def _trigrams(data: bytes) -> np.ndarray:
    """Hashed trigrams of ``data``; empty when it has fewer than three bytes."""
    b = _CLASSES[np.frombuffer(data, np.uint8)]
    if b.size < 3:
        return np.empty(0, np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77)) + b[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def _chunks(text: str) -> Iterator[np.ndarray]:
    """Trigrams of the whole text in pieces of bounded size."""
    data = b" " + text.encode("utf-8", "replace") + b" "
    for at in range(0, len(data) - 2, _CHUNK):
        yield _trigrams(data[at : at + _CHUNK + 2])


def codewords(n: int) -> np.ndarray:
    """``n`` codewords as rows of +1/-1, no column constant.

    Few languages get all distinct two-way splits; more get random splits,
    about ten per doubling, from a fixed seed.
    """
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= EXHAUSTIVE_LANGUAGES:
        splits = [{0, *rest} for k in range(n - 1) for rest in combinations(range(1, n), k)]
        return np.array([[1 if i in s else -1 for s in splits] for i in range(n)], np.int8)
    rng = np.random.default_rng(n)
    bits = int(np.ceil(10 * np.log2(n)))
    columns = [rng.permutation(np.where(np.arange(n) < n // 2, 1, -1)) for _ in range(bits)]
    return np.stack(columns, axis=1).astype(np.int8)


def _values(column: pa.Array) -> Iterator:
    """The values of a column, one at a time, so that a batch of texts isn't held twice."""
    return (value.as_py() for value in column)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(_values(batch["lang"]), _values(batch["text"])):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in _chunks(text):
                if grams.size < BUCKETS:
                    np.add.at(total, grams, 1)
                else:
                    total += np.bincount(grams, minlength=BUCKETS)
    for lang, total in counts.items():
        gram = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * gram.size, pa.string()), pa.array(gram, pa.int32()), pa.array(total[gram])],
            ["lang", "gram", "n"],
        )


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CodeModel | None:
    """Fit the bit classifiers on all rows with a text and a label; None without such rows."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = rows.mapInArrow(_count_trigrams, "lang string, gram int, n long")
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not found.num_rows:
        return None
    languages = sorted(set(found["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[[place[x] for x in found["lang"].to_pylist()], found["gram"].to_numpy()] += found["n"].to_numpy()
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        ones, zeros = share[codes[:, bit] > 0], share[codes[:, bit] < 0]
        if len(ones) and len(zeros):
            weights[:, bit] = np.log(ones.mean(axis=0)) - np.log(zeros.mean(axis=0))
    expected = share @ weights
    high = np.where(codes > 0, expected, np.inf).min(axis=0)
    low = np.where(codes < 0, expected, -np.inf).max(axis=0)
    one_sided = ~np.isfinite(high) | ~np.isfinite(low)
    high, low = np.where(one_sided, 1.0, high), np.where(one_sided, -1.0, low)
    return CodeModel(languages, codes, weights, (high + low) / 2, np.maximum((high - low) / 2, 1e-3))


def _decode(model: CodeModel, margins: np.ndarray) -> tuple[str, float, bool]:
    """Nearest codeword of the bit margins, its softmax share and the ambiguity flag."""
    z = (margins - model.middle) / model.spread
    weight = model.spread / model.spread.sum()
    losses = (np.logaddexp(0, -SHARPNESS * model.codes * z) * weight).sum(axis=1)
    order = np.argsort(losses, kind="stable")
    gap = losses[order[1]] - losses[order[0]] if len(order) > 1 else np.inf
    share = 1 / np.exp(SHARPNESS * (losses[order[0]] - losses)).sum()
    return model.languages[order[0]], float(min(1.0, share)), bool(gap < AMBIGUOUS_GAP)


def _predict(model: CodeModel | None, text: str | None) -> tuple[str, float, bool]:
    if model is None or text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    total, n = np.zeros(model.weights.shape[1]), 0
    for grams in _chunks(text):
        total += model.weights[grams].sum(axis=0, dtype=np.float64)
        n += grams.size
    return _decode(model, total / max(n, 1))


def identify(docs: DataFrame, model: CodeModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, which replace columns of these names."""
    added = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*added)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_predict(shipped.value, t) for t in _values(batch[text_col])]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = StructType(list(kept.schema)).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return kept.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_from_documents(docs: DataFrame) -> CodeModel | None:
    """The model of all labelled documents that are not held out."""
    return learn(docs.where(F.col("doc_id").isNotNull() & ~held_out()))


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) whose language is recognised, with all their columns.

    Unknown ones go, and ambiguous ones of which no language has half the score.
    """
    # Under neutral names no column of the documents is taken for a prediction.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    found = identify(docs.toDF(*names), learn_from_documents(docs), names[docs.columns.index("text")])
    known = found.where(f"lang_pred <> '{UNKNOWN}' and not (ambiguous and score < 0.5)")
    return known.select(*names).toDF(*docs.columns)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document of the store."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = learn_from_documents(docs)
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
