"""Token ids of whole texts from a ``tokenizers`` file, with words encoded once.

A tokenizer that never joins characters across white space gives the same ids
for a text as for its space-separated parts one after another.  Corpora repeat
their words, so each task remembers the ids of the parts it has seen.  The memory
goes with the task: Python workers live on and would keep it through later stages.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Environment variable that names the folder of tokenizer files.
TOKENIZER_DIR = "TOKENIZER_DIR"
WORD_BPE = "word_bpe_49k.json"
#: Parts after which a task starts its memory anew.
REMEMBERED = 100_000
#: Bytes of text whose parts are looked up together.
TOGETHER = 1 << 24
_ID = np.dtype("<u4")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


_BYTE_LETTERS = _byte_letters()
#: What the vocabulary's tokenizer keeps together of lower-case text below U+0130:
#: English endings, letters, single digits, and other characters but white space.
_RUNS = re.compile(
    "'(?:s|t|re|ve|m|ll|d)|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u012f]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    "|[^\t-\r \x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u012f0-9\xb2\xb3\xb9\xbc-\xbe]+"
)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    """One tokenizer per worker process and file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordIds(dict):
    """Ids of space-free text parts as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        # Below U+0130, lower case is one letter for one and composed already.
        if not part.isascii() and max(part) >= "\u0130":
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, _ID).tobytes()
        else:
            low = part.lower()
            runs = [low] if low.isalpha() else _RUNS.findall(low)
            if runs == [part]:
                letters = low if low.isascii() and low.isprintable() else "".join([_BYTE_LETTERS[b] for b in low.encode()])
                ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            else:
                # "Word," has the ids of "word" and ",": look up the more common forms.
                ids = b"".join([self[run] for run in runs])
        self[part] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each whole text; a null has none.

        Each different part of some neighbouring texts is looked up once.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        piles = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(piles)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if len(self) > REMEMBERED:
                self.clear()
            split = pc.split_pattern(texts[start:end], " ")
            parts = split.flatten().dictionary_encode()
            found = list(map(self.__getitem__, parts.dictionary.to_pylist()))
            sizes = np.fromiter(map(len, found), np.int32, len(found)) // _ID.itemsize
            places = parts.indices.to_numpy()
            lengths = sizes[places]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            # Where the ids of each occurrence stand among the ids of the different parts.
            shifts = (np.cumsum(sizes, dtype=np.int32) - sizes)[places] - ends[:-1]
            ids = np.frombuffer(b"".join(found), _ID)[np.repeat(shifts, lengths) + np.arange(ends[-1], dtype=np.int32)]
            bounds = ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])].tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))
