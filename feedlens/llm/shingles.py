"""Sets of word shingles as sorted 64-bit fingerprints, computed on whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
#: Text hashed at once; the arrays of hashes take some fifty times as much.
_BATCH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _byte_table() -> np.ndarray:
    """A random number per byte; A-Z count as a-z."""
    table = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_TABLE = _byte_table()
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit polynomial hashes over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS["up"].size < n:
        _POWERS["up"] = _powers(_BASE, n)
        _POWERS["down"] = _powers(pow(_BASE, -1, 1 << 64), n)
    return _POWERS["up"][:n], _POWERS["down"]


def _sets_of(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = _GAP[data]
    # One gap byte after each word stays; all others go.
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    lasts = np.cumsum([len(t) + 1 for t in texts])
    ends_of_text = np.cumsum(keep)[lasts - 1]
    data, gap = data[keep], gap[keep]
    ends = np.flatnonzero(gap)
    if not ends.size:
        return [np.empty(0, np.uint64)] * len(texts)
    starts = np.r_[0, ends[:-1] + 1]
    up, down = _power_tables(data.size + 1)
    sums = np.r_[np.uint64(0), np.cumsum(np.where(gap, np.uint64(7), _TABLE[data]) * up[: data.size])]
    bounds = np.searchsorted(starts, np.r_[0, ends_of_text])
    out = []
    spans = lambda a, b: mixed((sums[ends[b]] - sums[starts[a]]) * down[starts[a]])
    first = np.arange(max(0, starts.size - words + 1))
    hashes = spans(first, first + words - 1)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(hashes[a : b - words + 1]))
        else:
            out.append(spans(np.array([a]), np.array([b - 1])) if b > a else np.empty(0, np.uint64))
    return out


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending; a null text has none.

    Words are runs without ASCII white space, compared with A-Z in lower case.
    A text with fewer than ``words`` words is one shingle; one without words
    has none.
    """
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "replace"))
        size += len(batch[-1])
        if size > _BATCH_BYTES:
            yield from _sets_of(batch, words)
            batch, size = [], 0
    if batch:
        yield from _sets_of(batch, words)
