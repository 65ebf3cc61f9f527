"""Rating-derived labels and satisfaction measures as Column expressions.

The label rules compare with equality, exactly as the labelling policy is
written: a fractional 2.5 is *positive* (not <= 2, not == 3) and a 4.5 is a
*detractor* (not >= 5, not == 4).  NULL ratings give NULL labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_sentiment(rating: Column | str) -> Column:
    """Weak sentiment label: <=2 negative, ==3 neutral, otherwise positive."""
    r = _col(rating)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r <= 2, "negative")
        .when(r == 3, "neutral")
        .otherwise("positive")
    )


def nps_group(rating: Column | str) -> Column:
    """Simulated NPS group: >=5 promoter, ==4 passive, otherwise detractor."""
    r = _col(rating)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r >= 5, "promoter")
        .when(r == 4, "passive")
        .otherwise("detractor")
    )


def is_complaint(label: Column | str, rating: Column | str) -> Column:
    """1 when the sentiment is negative or the rating is at most 2, else 0.

    A NULL rating counts as "not <= 2" (no three-valued logic leaks out).
    """
    cond = (_col(label) == "negative") | (_col(rating) <= 2)
    return F.coalesce(cond, F.lit(False)).cast("int")


def parse_rating(text: Column | str) -> Column:
    """Star rating from text: trimmed, read as a decimal number, else NULL."""
    t = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    return F.when(
        t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double")
    )


# ---------------------------------------------------------------- aggregates


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def pct_of_rows(cond: Column, scale: float = 100.0) -> Column:
    """``scale`` x share of rows where ``cond`` holds; NULL on no rows."""
    return F.try_divide(count_if(cond) * F.lit(float(scale)), F.count(F.lit(1)))


def nps_over_rated(group: Column | str = "nps_group") -> Column:
    """NPS = 100 x (promoters - detractors) / rows with a non-NULL group."""
    g = _col(group)
    return F.try_divide(
        (count_if(g == "promoter") - count_if(g == "detractor")) * F.lit(100.0),
        F.count(g),
    )


def nps_over_all(group: Column | str = "nps_group") -> Column:
    """NPS with every row (NULL groups included) in the divisor."""
    g = _col(group)
    return F.try_divide(
        (count_if(g == "promoter") - count_if(g == "detractor")) * F.lit(100.0),
        F.count(F.lit(1)),
    )
