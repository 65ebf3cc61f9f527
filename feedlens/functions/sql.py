"""The row rules as SQL functions, for queries written with ``spark.sql``.

They are temporary SQL functions, which Spark inlines into the query, so they
run as fast as the Column functions of the same names.  Such functions can't
aggregate, so ``nps(nps_group)`` is an Arrow function; a task holds the labels
of a whole group, a few bytes per row, and Spark wants it in a SELECT of its
own, without built-in aggregates.  ``avg(nps_points(rating))`` is the same score
without either limit.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import MASKS, NON_TEXT_PATTERN, PLACEHOLDER_PATTERN, SPACES_PATTERN
from feedlens.operators.taxonomy import DEFAULT_TAXONOMY, OTHER, keyword_pattern
from feedlens.session import computed_once


def _replaced(text: str, replacements: list[tuple[str, str]]) -> str:
    """SQL that applies the replacements in order, then collapses white space."""
    for pattern, new in [*replacements, (SPACES_PATTERN, " ")]:
        text = f'regexp_replace({text}, r"{pattern}", "{new}")'
    return f"trim({text})"


def _categorized(text: str) -> str:
    """SQL for the category with the most keyword hits, ties to the earlier one."""
    hits = [f'regexp_count(coalesce({text}, ""), r"{keyword_pattern(words)}")' for _, words in DEFAULT_TAXONOMY]
    scored = [(h, -i, name) for i, (h, (name, _)) in enumerate(zip(hits, DEFAULT_TAXONOMY))]
    # Without any hit, the highest priority wins.
    structs = [f"named_struct('hits', {h}, 'prio', {prio}, 'name', '{name}')" for h, prio, name in [*scored, ("0", 1, OTHER)]]
    return f"array_max(array({', '.join(structs)})).name"


SQL_FUNCTIONS = {
    "mask_pii(t STRING) RETURNS STRING": _replaced("coalesce(t, '')", MASKS),
    "clean_text(t STRING) RETURNS STRING": _replaced(
        "lower(mask_pii(t))", [(PLACEHOLDER_PATTERN, " "), (NON_TEXT_PATTERN, " ")]
    ),
    "rating_sentiment(r DOUBLE) RETURNS STRING": (
        "CASE WHEN r <= 2 THEN 'negative' WHEN r = 3 THEN 'neutral' WHEN r IS NOT NULL THEN 'positive' END"
    ),
    "nps_group(r DOUBLE) RETURNS STRING": (
        "CASE WHEN r >= 5 THEN 'promoter' WHEN r = 4 THEN 'passive' WHEN r IS NOT NULL THEN 'detractor' END"
    ),
    "nps_points(r DOUBLE) RETURNS DOUBLE": (
        "CASE nps_group(r) WHEN 'promoter' THEN 100D WHEN 'passive' THEN 0D WHEN 'detractor' THEN -100D END"
    ),
    "categorize(t STRING) RETURNS STRING": _categorized("t"),
}


def _promoter_score(groups: pa.Array) -> float:
    rated = len(groups) - groups.null_count
    count = lambda group: pc.sum(pc.equal(groups, group)).as_py() or 0
    return 100.0 * (count("promoter") - count("detractor")) / rated if rated else None


def register_functions(spark: SparkSession) -> None:
    """Make ``nps`` and the functions of ``SQL_FUNCTIONS`` known to the session."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    spark.udf.register("nps", F.arrow_udf(_promoter_score, "double"))


REVIEW_LINES = """
SELECT categorize(clean_text(text)) AS category,
       mask_pii(text) RLIKE '<(email|url|phone|user)>' AS is_personal,
       nps_group(rating) AS nps_group
FROM {reviews}
"""
REVIEW_REPORT = """
SELECT category, reviews, with_personal_data, nps
FROM (SELECT category, count(*) AS reviews, count_if(is_personal) AS with_personal_data FROM {lines} GROUP BY category)
JOIN (SELECT category, nps(nps_group) AS nps FROM {lines} GROUP BY category) USING (category)
"""


def review_report(reviews: DataFrame) -> DataFrame:
    """Per complaint category: reviews, those with personal data in them, and their promoter score."""
    spark = reviews.sparkSession
    register_functions(spark)
    lines = computed_once(spark.sql(REVIEW_LINES, reviews=reviews))
    return spark.sql(REVIEW_REPORT, lines=lines)
