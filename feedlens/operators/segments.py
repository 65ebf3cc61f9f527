"""Satisfaction by segment, plan, channel and region, plus cross-tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.ratings import (
    count_if,
    nps_over_all,
    nps_over_rated,
    pct_of_rows,
    rating_sentiment,
)
from feedlens.operators.enrich import ANALYSED_SQL
from feedlens.operators.kpis import last_two_months
from feedlens.schema import DIMENSIONS

_WITH_E = "WITH e AS (" + ANALYSED_SQL + ")\n"


def segment_table(frame: DataFrame, by: str | list[str] = "customer_segment") -> DataFrame:
    """Volume, mean rating, negative percent and NPS per value of ``by``.

    Rows with a NULL in a grouping column are left out; least satisfied
    (lowest NPS) first, NULL NPS last.
    """
    keys = [by] if isinstance(by, str) else list(by)
    bad = [k for k in keys if k not in DIMENSIONS]
    if bad or not keys:
        raise ValueError(f"segment keys must be among {DIMENSIONS}, got {keys}")
    rows = frame
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            F.avg("rating").alias("avg_rating"),
            pct_of_rows(F.col("sentiment_label") == "negative").alias("negative_share"),
            nps_over_rated().alias("nps"),
        )
        .orderBy(F.col("nps").asc_nulls_last(), *keys)
    )


SEGMENT_TABLE_SQL = _WITH_E + """
SELECT customer_segment, count(*) AS feedback_count, avg(rating)::DOUBLE AS avg_rating,
       100.0::DOUBLE * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*)
             AS negative_share,
       100.0::DOUBLE * (count(*) FILTER (WHERE nps_group = 'promoter')
                      - count(*) FILTER (WHERE nps_group = 'detractor'))
             / NULLIF(count(nps_group), 0) AS nps
FROM e WHERE customer_segment IS NOT NULL
GROUP BY customer_segment ORDER BY nps ASC NULLS LAST, customer_segment
"""


def segment_satisfaction(frame: DataFrame) -> DataFrame:
    """Per (segment, plan): volume, mean rating, negative fraction, NPS (all rows)."""
    return (
        frame.groupBy("customer_segment", "plan")
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            F.avg("rating").alias("avg_rating"),
            pct_of_rows(F.col("sentiment_label") == "negative", 1.0).alias("negative_share"),
            nps_over_all().alias("nps"),
        )
        .orderBy(F.col("nps").asc_nulls_last(), "customer_segment", "plan")
    )


SEGMENT_SATISFACTION_SQL = _WITH_E + """
SELECT customer_segment, plan, count(*) AS feedback_count, avg(rating)::DOUBLE AS avg_rating,
       1.0::DOUBLE * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*)
             AS negative_share,
       100.0::DOUBLE * (count(*) FILTER (WHERE nps_group = 'promoter')
                      - count(*) FILTER (WHERE nps_group = 'detractor')) / count(*) AS nps
FROM e GROUP BY customer_segment, plan ORDER BY nps, customer_segment, plan
"""


def channel_sentiment(frame: DataFrame) -> DataFrame:
    """Feedback counts per (channel, sentiment label) pair that occurs."""
    return (
        frame.groupBy("channel", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("feedback_count"))
        .orderBy("channel", "sentiment_label")
    )


CHANNEL_SENTIMENT_SQL = _WITH_E + """
SELECT channel, sentiment_label, count(*) AS feedback_count
FROM e GROUP BY channel, sentiment_label ORDER BY channel, sentiment_label
"""


def complaint_share_channel_month(frame: DataFrame) -> DataFrame:
    """Percent of feedback that is a complaint, per (month, channel)."""
    return (
        frame.groupBy("feedback_month", "channel")
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            count_if(F.col("is_complaint") == 1).alias("complaints"),
        )
        .withColumn(
            "complaint_share", F.col("complaints") * F.lit(100.0) / F.col("feedback_count")
        )
        .orderBy("feedback_month", "channel")
    )


COMPLAINT_SHARE_CHANNEL_MONTH_SQL = _WITH_E + """
SELECT feedback_month, channel, count(*) AS feedback_count,
       count(*) FILTER (WHERE is_complaint = 1) AS complaints,
       100.0::DOUBLE * count(*) FILTER (WHERE is_complaint = 1) / count(*) AS complaint_share
FROM e GROUP BY feedback_month, channel ORDER BY feedback_month, channel
"""


def complaint_rating_by_plan(frame: DataFrame) -> DataFrame:
    """Mean rating of complaints versus non-complaints for each plan."""
    c = F.col("is_complaint") == 1
    o = F.col("is_complaint") == 0
    return (
        frame.groupBy("plan")
        .agg(
            count_if(c).alias("complaints"),
            count_if(o).alias("others"),
            F.avg(F.when(c, F.col("rating"))).alias("avg_rating_complaints"),
            F.avg(F.when(o, F.col("rating"))).alias("avg_rating_other"),
        )
        .orderBy("plan")
    )


COMPLAINT_RATING_BY_PLAN_SQL = _WITH_E + """
SELECT plan, count(*) FILTER (WHERE is_complaint = 1) AS complaints,
       count(*) FILTER (WHERE is_complaint = 0) AS others,
       avg(rating) FILTER (WHERE is_complaint = 1)::DOUBLE AS avg_rating_complaints,
       avg(rating) FILTER (WHERE is_complaint = 0)::DOUBLE AS avg_rating_other
FROM e GROUP BY plan ORDER BY plan
"""


def negative_vs_segment(frame: DataFrame, segment: str = "churn_risk") -> DataFrame:
    """2x2 counts of (segment member, negative sentiment) and their correlation.

    The Pearson correlation of two 0/1 indicators is computed from the four
    exact counts (phi coefficient), NULL when either indicator is constant.
    """
    r = F.col("customer_segment") == F.lit(segment)
    g = F.col("sentiment_label") == "negative"
    r = F.coalesce(r, F.lit(False))
    g = F.coalesce(g, F.lit(False))
    counts = frame.agg(
        count_if(r & g).alias("both"),
        count_if(r & ~g).alias("segment_only"),
        count_if(~r & g).alias("negative_only"),
        count_if(~r & ~g).alias("neither"),
    ).na.fill(0)
    b, s, ng, nn = (F.col(c).cast("double") for c in ("both", "segment_only", "negative_only", "neither"))
    n = b + s + ng + nn
    rr = b + s
    gg = b + ng
    den = F.sqrt(rr * (n - rr) * gg * (n - gg))
    corr = F.when(den > 0, (n * b - rr * gg) / den)
    return counts.withColumn("correlation", corr)


NEGATIVE_VS_CHURN_RISK_SQL = _WITH_E + """,
x AS (SELECT coalesce(customer_segment = 'churn_risk', false) AS r,
             coalesce(sentiment_label = 'negative', false) AS g FROM e)
SELECT count(*) FILTER (WHERE r AND g) AS both,
       count(*) FILTER (WHERE r AND NOT g) AS segment_only,
       count(*) FILTER (WHERE NOT r AND g) AS negative_only,
       count(*) FILTER (WHERE NOT r AND NOT g) AS neither,
       CASE WHEN stddev_pop(r::INT) > 0 AND stddev_pop(g::INT) > 0
            THEN corr(r::INT, g::INT) END AS correlation
FROM x
""".replace("\n,\nx AS", ",\nx AS")


def region_nps_drop(frame: DataFrame, top: int = 10) -> DataFrame:
    """The regions whose NPS fell most from the previous to the latest month."""
    monthly = frame.groupBy("feedback_month", "region").agg(nps_over_rated().alias("nps"))
    wide = last_two_months(monthly).groupBy("region").agg(
        F.max(F.when(F.col("month_rank") == 2, F.col("nps"))).alias("previous_nps"),
        F.max(F.when(F.col("month_rank") == 1, F.col("nps"))).alias("latest_nps"),
    )
    return (
        wide.filter(F.col("previous_nps").isNotNull() & F.col("latest_nps").isNotNull())
        .withColumn("nps_drop", F.col("previous_nps") - F.col("latest_nps"))
        .orderBy(F.col("nps_drop").desc(), "region")
        .limit(top)
    )


REGION_NPS_DROP_SQL = _WITH_E + """,
m AS (SELECT feedback_month, row_number() OVER (ORDER BY feedback_month DESC) AS rk
      FROM (SELECT DISTINCT feedback_month FROM e) d),
m2 AS (SELECT * FROM m WHERE rk <= 2 AND (SELECT count(*) FROM m) >= 2),
p AS (SELECT region, rk,
             100.0::DOUBLE * (count(*) FILTER (WHERE nps_group = 'promoter')
                            - count(*) FILTER (WHERE nps_group = 'detractor'))
                   / NULLIF(count(nps_group), 0) AS nps
      FROM e JOIN m2 USING (feedback_month) GROUP BY region, rk),
w AS (SELECT region, max(nps) FILTER (WHERE rk = 2) AS previous_nps,
             max(nps) FILTER (WHERE rk = 1) AS latest_nps FROM p GROUP BY region)
SELECT region, previous_nps, latest_nps, previous_nps - latest_nps AS nps_drop
FROM w WHERE previous_nps IS NOT NULL AND latest_nps IS NOT NULL
ORDER BY nps_drop DESC, region LIMIT 10
""".replace("\n,\nm AS", ",\nm AS")


def rating_distribution(feedback: DataFrame) -> DataFrame:
    """Histogram of stored ratings with share and rating-derived label."""
    h = feedback.filter(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return (
        h.withColumn("share", F.col("count") / total)
        .withColumn("weak_label", rating_sentiment("rating"))
        .orderBy("rating")
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       CASE WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral' ELSE 'positive' END
           AS weak_label
FROM feedback WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def nps_mix_by_dimension(frame: DataFrame, dim: str = "customer_segment") -> DataFrame:
    """Percent of promoters, passives and detractors per value of ``dim``."""
    if dim not in DIMENSIONS:
        raise ValueError(f"dim must be one of {DIMENSIONS}")
    rows = frame.filter(F.col("nps_group").isNotNull() & F.col(dim).isNotNull())
    counts = rows.groupBy(F.col(dim).alias("value"), "nps_group").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("value"))
    return counts.withColumn("share", F.col("count") * F.lit(100.0) / total).orderBy(
        "value", "nps_group"
    )


NPS_MIX_BY_DIMENSION_SQL = _WITH_E + """
SELECT customer_segment AS value, nps_group, count(*) AS count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS share
FROM e WHERE nps_group IS NOT NULL AND customer_segment IS NOT NULL
GROUP BY customer_segment, nps_group ORDER BY value, nps_group
"""
