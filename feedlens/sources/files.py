"""Readers for landed export files (CSV or JSON lines, optionally gzip).

Files are always read with an explicit schema: inference would need an extra
pass over the data and damages identifiers (``0012`` becomes ``12``).  CSV
records may hold quoted newlines and doubled quotes, so CSV is read in
multi-line mode with ``"`` as the escape character.  Gzip files are not
splittable; callers that read few large ``.gz`` files should repartition
after the scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

REQUIRED_COLUMNS = ("created_at", "text")


def is_json_lines(path: str) -> bool:
    """JSON lines when ``.jsonl`` or ``.json`` is among the suffixes (``x.jsonl.gz``)."""
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    suffixes = name.split(".")[1:]
    return "jsonl" in suffixes or "json" in suffixes


def read_landed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    fmt: str | None = None,
) -> DataFrame:
    """Read CSV or JSON-lines files (gzip by suffix) with a fixed schema.

    ``fmt`` is ``'csv'`` or ``'json'``; by default it is chosen from the
    suffixes of the first path.  CSV paths may differ in their columns and
    column order and are stacked by name; the files below one path share one
    header, and a file with another one is rejected when it is read.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    if fmt is None:
        fmt = "json" if is_json_lines(plist[0]) else "csv"
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(plist)
    if fmt == "csv":
        # CSV binds a schema by position, so the header decides the layout:
        # known columns keep their declared type, unknown ones are text.
        options = {"header": True, "multiLine": True, "escape": '"'}
        by_header = defaultdict(list)
        for path in plist:
            by_header[tuple(spark.read.options(**options).csv(path).columns)].append(path)
        declared = {f.name: f for f in schema.fields}
        parts = []
        for header, same in by_header.items():
            layout = StructType([declared.get(name, StructField(name, StringType())) for name in header])
            parts.append(spark.read.schema(layout).options(**options, enforceSchema=False).csv(same))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    raise ValueError(f"unknown format {fmt!r}; use 'csv' or 'json'")


def apply_column_map(df: DataFrame, column_map: Mapping[str, str] | None) -> DataFrame:
    """Rename source columns to canonical names (``{source: canonical}``)."""
    if not column_map:
        return df
    present = {k: v for k, v in column_map.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail early (schema only, no job) when mapped columns are missing."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(
            f"source is missing required columns after mapping: {missing}; "
            f"available columns: {sorted(df.columns)}; "
            "map source names with column_map={'source_name': 'canonical_name'}"
        )
    return df


def with_default_dimensions(df: DataFrame, value: str = "unknown") -> DataFrame:
    """Add absent dimension columns as a constant and an absent rating as NULL."""
    out = df
    if "rating" not in out.columns:
        out = out.withColumn("rating", F.lit(None).cast("double"))
    for d in ("channel", "plan", "region", "customer_segment"):
        if d not in out.columns:
            out = out.withColumn(d, F.lit(value))
    return out
