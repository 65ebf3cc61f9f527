"""Column functions for personal-data masking and text normalisation.

All functions are built from JVM regular expressions, so they run inside
whole-stage code generation instead of a Python UDF.  ``(?U)`` switches Java's
``\\w``, ``\\b``, ``\\s`` and ``\\d`` to Unicode semantics, so ``@jürgen`` is
one handle and umlauts are word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masking patterns, applied in this order (e-mail before URL, URL before phone).
EMAIL_PATTERN = r"(?U)\b[\w.+-]+@[\w-]+\.[\w.-]+\b"
URL_PATTERN = r"(?U)https?://\S+|www\.\S+"
PHONE_PATTERN = r"(?U)(?<!\w)\+?\d[\d\s/-]{6,}\d(?!\w)"
HANDLE_PATTERN = r"(?U)@\w+"
SPACES_PATTERN = r"(?U)\s+"
MASKS = [
    (EMAIL_PATTERN, " <email> "),
    (URL_PATTERN, " <url> "),
    (PHONE_PATTERN, " <phone> "),
    (HANDLE_PATTERN, " <user> "),
]

# Every e-mail, URL and handle contains one of these; phone numbers don't.
MASK_SIGNS = ("@", "http", "www.")

# Placeholders written by masking; removed again from the cleaned text.
PLACEHOLDER_PATTERN = r"<(email|url|phone|user)>"
# Characters kept by cleaning: lower-case ASCII letters, German umlauts and
# sharp s, digits, white space and the apostrophe.
NON_TEXT_PATTERN = r"(?U)[^a-zäöüß0-9\s']"

# Word tokens of the vectorisers: runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\w\w+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: Column | str) -> Column:
    """Collapse every run of (Unicode) white space to one blank and strip."""
    return F.trim(F.regexp_replace(_col(c), SPACES_PATTERN, " "))


def mask_pii(c: Column | str) -> Column:
    """Replace e-mails, URLs, phone numbers and @handles by placeholders.

    NULL text is treated as the empty string.  Texts without any of
    ``MASK_SIGNS``, which are most, are only searched for phone numbers.
    """
    t = F.coalesce(_col(c), F.lit(""))
    signs = [t.contains(sign) for sign in MASK_SIGNS]
    masked = t
    for pattern, placeholder in MASKS:
        masked = F.regexp_replace(masked, pattern, placeholder)
    phones = F.regexp_replace(t, PHONE_PATTERN, dict(MASKS)[PHONE_PATTERN])
    return collapse_spaces(F.when(signs[0] | signs[1] | signs[2], masked).otherwise(phones))


def clean_masked(masked: Column | str) -> Column:
    """Normalise already masked text for the text models.

    Lower-case, drop the placeholders, turn everything but letters a-z,
    umlauts, digits, white space and apostrophes into blanks, collapse.
    """
    t = F.lower(_col(masked))
    t = F.regexp_replace(t, PLACEHOLDER_PATTERN, " ")
    t = F.regexp_replace(t, NON_TEXT_PATTERN, " ")
    return collapse_spaces(t)


def clean_text(c: Column | str) -> Column:
    """Mask and normalise raw text in one expression (NULL becomes '')."""
    return clean_masked(mask_pii(c))


def word_count(clean: Column | str) -> Column:
    """Number of blank-separated words of a cleaned text; 0 for ''."""
    c = _col(clean)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("int")


def tokens(clean: Column | str) -> Column:
    """Word tokens (runs of at least two word characters), in text order."""
    return F.regexp_extract_all(_col(clean), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(toks: Column, stop_words: list[str]) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    if not stop_words:
        return toks
    return F.filter(toks, lambda t: ~t.isin(sorted(set(stop_words))))


def ngrams(toks: Column, n: int) -> Column:
    """Consecutive ``n``-grams of a token array joined by one blank.

    Built by zipping shifted slices (no per-element indexing inside a lambda)
    so the tokenising expression is evaluated once per row.
    """
    if n == 1:
        return toks
    size = F.size(toks)
    length = F.greatest(size - F.lit(n - 1), F.lit(0))
    shifted = [F.slice(toks, F.lit(i + 1), length) for i in range(n)]
    zipped = F.arrays_zip(*shifted)
    fields = [f"{i}" for i in range(n)]
    return F.transform(
        zipped,
        lambda z: F.concat_ws(" ", *[z[f] for f in fields]),
    )


def ngram_range(toks: Column, lo: int, hi: int) -> Column:
    """All n-grams with ``lo <= n <= hi`` (in order of n, then position)."""
    parts = [ngrams(toks, n) for n in range(lo, hi + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
