"""Per-document operators against plain-Python versions, direct encoding and exact round trips."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from feedlens.llm import byte_pairs, language_id, packing, quality_rules, sharding, token_counts, token_files
from feedlens.llm.word_tokens import WORD_BPE, tokenizer_file
from tests.llm.rows import documents


def multiset(pairs) -> Counter:
    return Counter(map(repr, pairs))


def word_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def quality_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures_equal_counting_by_hand(spark):
    docs = documents(spark)
    judged = quality_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    wanted = [(r.doc_id, *quality_by_hand(r.text)) for r in docs.collect()]
    assert multiset(map(tuple, judged.collect())) == multiset(wanted)


def test_good_documents_keep_all_columns(spark):
    plain = "the words of this text are plain and it is good for a reader to have them in order now".split()
    clean = " ".join(w + x for x in ("", "s", "ly") for w in plain)
    docs = documents(spark, [clean, "### $$$ %%% " * 20, clean.replace(" ", " | ")])
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (True, 0)]


def test_codewords_are_distinct_and_far_apart():
    codes = language_id.codewords(4)
    assert codes.shape == (4, 7)
    assert min((codes[i] != codes[j]).sum() for i in range(4) for j in range(i)) == 4
    assert len({tuple(c) for c in language_id.codewords(30)}) == 30


def test_language_predictions(spark):
    # Made-up languages, told apart by their letters.
    rng = random.Random(4)
    letters = {"aa": "abcdeee", "bb": "efghiii", "cc": "klmnooo"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    rows = [(i, make(lang), lang, "clash") for i, lang in enumerate([*letters] * 30)]
    train = spark.createDataFrame([*rows, (None, None, "aa", ""), (500, "x", None, "")], "doc_id long, text string, lang string, score string")
    model = language_id.learn(train)
    test = spark.createDataFrame([*rows[:9], (90, None, None, ""), (91, "12 34", None, ""), (92, "", None, "")], train.schema)
    found = {r.doc_id: r for r in language_id.identify(test, model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang, _ in rows[:9])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (90, 91, 92))
    assert language_id.learn(train.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(test, None).collect()} == {"und"}


def test_variable_length_code_round_trip():
    values = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], "<u4")
    for n in range(values.size + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_token_files_give_back_all_ids_in_order(spark, scratch_dir):
    docs = documents(spark)
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", tokenizer_file(WORD_BPE))
    found = token_files.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert multiset((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == multiset(
        (r.doc_id, [*word_ids(r.text), 1]) for r in docs.collect()
    )
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def test_token_files_encode_each_text_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = documents(spark).select("doc_id", "text")
    token_files.write_tokens(docs.mapInArrow(seen, docs.schema), f"{scratch_dir}/once", tokenizer_file(WORD_BPE))
    # Range partitioning reads the ids once more, to find its bounds.
    assert read.value <= 2 * docs.count()
    found = token_files.read_tokens(spark, f"{scratch_dir}/once").collect()
    assert multiset((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == multiset(
        (r.doc_id, [*word_ids(r.text), 1]) for r in docs.collect()
    )


@pytest.mark.parametrize("room", [1, 17, 100])
def test_fullest_combination_is_the_largest_possible(room):
    rng = random.Random(room)
    for _ in range(50):
        items = rng.choices(range(1, 40), k=7)
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        chosen = packing.fullest(dict(Counter(items)), room)
        assert sum(chosen) == max(s for s in sums if s <= room) and not Counter(chosen) - Counter(items)


def test_packed_sequences_hold_every_id_once(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, tokenizer_file(WORD_BPE), capacity=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [*word_ids(r.text), 0]
        assert sorted(by_doc[r.doc_id]) == [(i, s, ids[s : s + 128]) for i, s in enumerate(range(0, len(ids), 128))]
    for places in by_sequence.values():
        lengths = [n for _, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *lengths])[:-1].tolist() and sum(lengths) <= 128


def test_byte_pairs_equal_the_library_on_long_runs():
    codec = byte_pairs.byte_pairs(tokenizer_file(byte_pairs.BYTE_BPE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(6)
    for alphabet in ("ab", "thein", "éèü", "=-_", "\n \t", "中文字", "09", "aaaab "):
        for size in (1, 33, 500, 5000):
            text = "".join(rng.choices(alphabet, k=size))
            ids = np.frombuffer(codec.encode(text), "<u4").tolist()
            assert ids == library.encode_ordinary(text) and codec.decode(ids).decode() == text


def test_encoded_documents_decode_to_their_bytes(spark):
    path, docs = tokenizer_file(byte_pairs.BYTE_BPE), documents(spark)
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect()
    assert multiset((r.doc_id, bytes(r.content)) for r in found) == multiset(
        (r.doc_id, (r.text or "").encode()) for r in docs.collect()
    )


def test_trie_counts_equal_counting_word_by_word(spark):
    scores = {"▁a": -1.0, "b": -2.0, "ab": -2.5, "▁ab": -4.0, "ba": -1.5, "a": -3.0, "▁": -3.5}
    counter = token_counts.UnigramCounts(scores)

    def alone(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * token_counts.BYTE_SCORE, best[end - 1][1] - size)]
            ways += [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
            best.append(max(ways))
        return -best[-1][1]

    words = {"".join(random.Random(i).choices("abé", k=i % 9 + 1)) for i in range(300)}
    assert dict(counter.count_words(words)) == {w: alone("▁" + w) for w in words}
    found = token_counts.count_tokens(documents(spark), tokenizer_file(token_counts.PIECES))
    assert found.where("doc_id = 9000 and n_tokens = 0 and n_words = 0").count() == 1


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = documents(spark, [f"text {i} " * (i % 9) for i in range(400)] + ["hot text"] * 200)
    rows = sharding.shard_documents(docs, shards=5).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len(r.text.encode()) + 16
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 200


def test_empty_tables(spark):
    empty = documents(spark, [])
    path = tokenizer_file(WORD_BPE)
    assert quality_rules.judge(empty).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert byte_pairs.encode_documents(empty, tokenizer_file(byte_pairs.BYTE_BPE)).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file(token_counts.PIECES)).count() == 0


def test_empty_token_files(spark, scratch_dir):
    token_files.write_tokens(documents(spark, []), f"{scratch_dir}/none", tokenizer_file(WORD_BPE))
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0
