"""Token counts under a unigram vocabulary, computed in a trie of the words.

The best segmentation of a word only depends on its prefixes, and words share
prefixes.  Distinct words are therefore visited as the paths of a trie: the
forward score of a node (best log-probability of the prefix, and how many
pieces it takes) is computed once and serves every word below it; the node
where a word ends holds its count.

Visiting the words in sorted order walks the trie depth first, so only the
scores along the current path are held.  A text is split at white space and
every word starts with the vocabulary's word mark.  Characters that no piece
covers count as their UTF-8 bytes.

Piece probabilities follow Zipf's law over the vocabulary's order, which is by
falling frequency.

Defined results for odd input: a null or blank text has no words and no
tokens; repeated rows are counted one by one; an empty table gives an empty
result; columns other than id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import log
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.word_tokens import tokenizer_file

PIECES = "piece_bpe_32k.model"
WORD_MARK = "▁"
#: Log-probability of a byte outside all pieces.
BYTE_SCORE = -20.0
REMEMBERED = 500_000


class UnigramCounts:
    """Token counts of words under a table of piece log-probabilities."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramCounts:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = (i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
        return cls({model.id_to_piece(i): -log(rank + 3) for rank, i in enumerate(usable)})

    def count_words(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """(word, number of tokens) for distinct ``words``, by one walk over their trie."""
        before, path = "", [(0.0, 0)]
        for word in sorted(words):
            marked = WORD_MARK + word
            shared = len(commonprefix((before, marked)))
            del path[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "replace"))
                score, count = path[end - 1]
                best = (score + size * BYTE_SCORE, -(count + size))
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(marked[start:end])
                    if piece is not None:
                        score, count = path[start]
                        best = max(best, (score + piece, -(count + 1)))
                path.append((best[0], -best[1]))
            before = marked
            yield word, path[-1][1]

    def count_texts(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each list of words; new words are counted together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(chain.from_iterable(texts)).difference(self.known)
        self.known.update(self.count_words(new))
        return [sum(map(self.known.__getitem__, words)) for words in texts]


@lru_cache(maxsize=2)
def unigram_counts(path: str) -> UnigramCounts:
    """One memory of word counts per worker process and file."""
    return UnigramCounts.from_file(path)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                words = [(text or "").split() for text in part["text"].to_pylist()]
                columns = [
                    part["doc_id"],
                    pa.array(map(len, words), pa.int64()),
                    pa.array(unigram_counts(model_path).count_texts(words), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of words and tokens of every document of the store."""
    return count_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file(PIECES))
