"""Quality rules: a threshold table compiled into one Spark projection.

``RULES`` names a ratio, a comparison and a threshold per line.  The table is
turned into a single boolean expression over measures of the whole text, so a
scan, a projection and nothing else decides which documents stay: no shuffle,
no user function, no state.

Defined results for odd input: a null or blank text has no words and fails;
every ratio with a zero denominator counts as 0; repeated rows are judged one
by one; an empty table gives an empty result.  Input columns other than the id and the
text are not read, so they cannot clash with the measures.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_GAPS = " \t\n\x0b\x0c\r"
_GAP_RUN = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

#: Frequent function words of the supported languages.
STOP_WORDS = (
    "the of and to in is that it for as with was on are be this by at from or have an not "
    "der die und das ist nicht mit von zu den ein eine auf für im dem des sich auch als "
    "le la les et des est un une que dans pour qui sur pas du au ce il ne se "
    "el los las y en es una por con para del se no su al lo como más pero"
).split()


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside [``least``, ``most``]."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: The default table; ratios are per word, per character or per line.
RULES = (
    Rule("word_length", "mean_word_length", 2.0, 15.0),
    Rule("symbols", "symbol_ratio", None, 0.1),
    Rule("letters", "letter_ratio", 0.6, None),
    Rule("function_words", "stop_word_ratio", 0.01, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.7),
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    size = F.size(words)

    def covered(windows: Column) -> Column:
        # (hash, start) pairs in hash order: repeated windows stand side by side.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = F.filter(
                s,
                lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]),
            )
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def length(starts: Column) -> Column:
            # Windows overlap: each adds what lies before the next one starts.
            steps = F.transform(
                starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)))
            )
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return _bound(_bound(pairs, twins), length)

    starts = F.sequence(F.lit(1), size - (WINDOW - 1))
    # Each word is hashed once, not once per window.
    windows = _bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))),
    )
    any_twice = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long"))
    return F.when(size > WINDOW, _bound(windows, any_twice)).otherwise(F.lit(0).cast("long"))


def _measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    """Counts over the whole text; ``text`` is never null."""
    either_case = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, _GAPS, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(either_case))),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _ratios() -> dict[str, Column]:
    def part(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    return {
        "mean_word_length": part("word_chars", "n_words"),
        "symbol_ratio": part("n_symbols", "word_chars"),
        "letter_ratio": part("n_letters", "word_chars"),
        "stop_word_ratio": part("n_stop_words", "n_words"),
        "dup_line_ratio": part("n_dup_lines", "n_lines"),
    }


def compile_rules(rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """(all rules hold, names of the rules that fail) as two expressions."""
    holds = {
        r.name: (F.lit(True) if r.least is None else F.col(r.measure) >= r.least)
        & (F.lit(True) if r.most is None else F.col(r.measure) <= r.most)
        for r in rules
    }
    passed = F.lit(True)
    for ok in holds.values():
        passed = passed & ok
    failed = F.array_compact(F.array(*(F.when(~ok, F.lit(name)) for name, ok in holds.items())))
    return passed, failed.cast("array<string>")


def judge(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Id, counts, ratios, ``base_failed``, ``kept`` and the names of failed rules per document."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    core = F.btrim(F.col("text"), F.lit(_GAPS))
    parts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        "text",
        F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, _GAP_RUN)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_GAPS)) != "").alias("lines"),
    )
    counts = _measures(F.col("text"), F.col("words"), F.col("lines"))
    # A one-row generator: filters on the verdict aren't pushed below it, which
    # would evaluate the measures once more for every rule.
    measured = parts.select("doc_id", F.inline(F.array(F.struct(*(c.alias(n) for n, c in counts.items())))))
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    passed, failed = compile_rules(rules)
    return (
        measured.withColumns({**_ratios(), "base_failed": base})
        .withColumn("kept", ~F.col("base_failed") & passed)
        .withColumn("failed_rules", failed)
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the default rules keep, with all their columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    return judge(whole, id_col="row").where("kept").select("doc_id.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the default rule table on every document of the store."""
    judged = judge(spark.read.parquet(f"{base}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))
