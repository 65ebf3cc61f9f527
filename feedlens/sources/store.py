"""Readers for the stored tables of a feedback store.

A store is a folder holding one Parquet dataset per table
(``<base>/<table>.parquet``).  Readers return lazy DataFrames: projections and
filters applied later reach the Parquet scan (column pruning, pushed filters,
row-group skipping).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORED_TABLES = ("feedback", "feedback_analysis", "topics", "model_runs")
LANDED_TABLES = ("feedback_raw", "product_reviews", "support_tweets")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the store at ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it yields fewer splits than slots.

    A Parquet file is split by row groups; a store of few large row groups
    gives fewer scan tasks than cores, and the regex-heavy text work that
    follows the scan would run on one core.  Only then is a round-robin
    repartition added; a large store already scans in many splits and is
    left untouched (no extra shuffle).
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. Spark Connect) keep the scan as is.
        return df
    return df.repartition(slots) if splits < slots else df


def feedback(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feedback")


def feedback_analysis(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feedback_analysis")


def topics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topics")


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_runs")


def feedback_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feedback_raw")


def product_reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_reviews")


def support_tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "support_tweets")
