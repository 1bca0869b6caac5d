"""Stored tables, one Parquet dataset per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``{folder}/{name}.parquet``.  Parquet scans prune columns and
    push filters down, so callers select and filter freely."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
