"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adfreq.session import new_work_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet to a new folder under the checkpoint folder
    and read back: computed once, compressed, and safe from lost executors."""
    folder = new_work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
