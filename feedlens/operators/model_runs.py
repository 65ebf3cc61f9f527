"""Model evaluation log: decoding stored metrics and picking the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from feedlens.schema import MODEL_RUN_COLUMNS

# Every report entry is kept as raw JSON text first, because the 'accuracy'
# entry is a bare number while the others are objects.
_REPORT_SCHEMA = StructType([StructField("report", MapType(StringType(), StringType()))])
_ENTRY_SCHEMA = StructType(
    [
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("f1-score", DoubleType()),
        StructField("support", DoubleType()),
    ]
)


def model_run_metrics(runs: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """One row per (run, report entry other than 'accuracy')."""
    chosen = runs if not run_ids else runs.filter(F.col("run_id").isin(run_ids))
    parsed = chosen.select(
        "run_id", F.from_json("metrics_json", _REPORT_SCHEMA).alias("m")
    ).filter(F.col("m").isNotNull() & F.col("m.report").isNotNull())
    entries = parsed.select("run_id", F.explode(F.col("m.report")).alias("label", "raw")).filter(
        F.col("label") != "accuracy"
    )
    values = entries.select(
        "run_id", "label", F.from_json("raw", _ENTRY_SCHEMA).alias("v")
    )
    return values.select(
        "run_id",
        "label",
        F.col("v.precision").alias("precision"),
        F.col("v.recall").alias("recall"),
        F.col("v.`f1-score`").alias("f1_score"),
        F.col("v.support").cast("long").alias("support"),
    ).orderBy("run_id", "label")


MODEL_RUN_METRICS_SQL = """
SELECT run_id, j.key AS label,
       (j.value ->> 'precision')::DOUBLE AS precision,
       (j.value ->> 'recall')::DOUBLE AS recall,
       (j.value ->> 'f1-score')::DOUBLE AS f1_score,
       (j.value ->> 'support')::DOUBLE::BIGINT AS support
FROM model_runs, json_each(json_extract(metrics_json, '$.report')) AS j
WHERE json_valid(metrics_json) AND j.key <> 'accuracy'
ORDER BY run_id, label
"""


def latest_model_run(runs: DataFrame) -> DataFrame:
    """The stored run with the greatest run_at (a bounded top-1)."""
    return runs.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(1).select(
        *MODEL_RUN_COLUMNS
    )


LATEST_MODEL_RUN_SQL = """
SELECT run_id, run_at, model_name, n_train, n_test, accuracy, macro_f1, metrics_json
FROM model_runs ORDER BY run_at DESC, run_id DESC LIMIT 1
"""
