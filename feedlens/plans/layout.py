"""Physical layouts of the stored tables for large stores.

* ``feedback`` and ``feedback_analysis`` are joined 1:1 on ``feedback_id`` by
  almost every query.  Written as bucketed tables with the same number of
  buckets on that key, the join runs bucket by bucket with no exchange.
* Dashboard selections filter on dates; partitioning the enriched table by
  ``feedback_month`` lets Spark prune whole folders before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_bucketed(df: DataFrame, table: str, key: str = "feedback_id", buckets: int = 512) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    Use the same ``buckets`` for both sides of a join so matching buckets
    meet in one task.
    """
    df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table)


def save_by_month(df: DataFrame, path: str, month: str = "feedback_month") -> None:
    """Write ``df`` as Parquet folders per month, so date filters prune folders."""
    df.repartition(month).write.mode("errorifexists").partitionBy(month).parquet(path)
