"""Fill-in-the-middle samples against regular expressions on whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from feedlens.llm import fill_in_middle as fim
from tests.llm.rows import documents, multiset

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    name = "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [1, 50, fim.FRAME_BYTES])
def test_samples_equal_cutting_whole_texts(spark, size):
    docs = documents(spark).union(documents(spark, ["a <M> marker " * 9, " lead and end \n", "🙂 é" * 99, "\x0b"]))
    frames = fim.text_frames(docs, size)
    wanted = [(r.doc_id, *by_hand(r.doc_id, r.text)) for r in docs.collect()]
    assert {w[2] for w in wanted} == {"plain", "spm", "psm"}
    assert multiset(map(tuple, fim.samples(frames).collect())) == multiset(wanted)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = [(r.doc_id, sha(r.text or "")) for r in docs.collect()]
    digests = fim.sample_digests(frames).collect()
    assert multiset((r.doc_id, r.restored_sha256) for r in digests) == multiset(texts)
    assert multiset((r.doc_id, r.output_sha256) for r in digests) == multiset((w[0], sha(w[-1])) for w in wanted)


def test_no_documents(spark):
    assert fim.sample_digests(fim.text_frames(documents(spark, []))).count() == 0


def test_a_cut_opens_one_frame():
    text = b"some words " * 1000
    units, frames = fim.frames_of(text, zstandard.ZstdCompressor(), 100)
    assert units == 2001 and len(frames) > 50
    framed = fim.FramedText(frames)
    opened = []
    framed._part = lambda i, part=framed._part: opened.append(i) or part(i)
    assert framed.after(1000).chars == len("some words " * 500) - 1
    assert len(opened) == 1
