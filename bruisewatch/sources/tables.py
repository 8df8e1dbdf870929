"""Parquet scans of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bruisewatch.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet reader because the
    scan stays a plain relation; callers select and filter afterwards.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
