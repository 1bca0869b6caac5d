"""The report as one tab-separated file with a header line.

``coalesce(1)`` after the sort merges the range-sorted partitions in order
into a single writer task, so the file keeps the report's order without a
second shuffle.  ``repartition(1)`` would shuffle and lose the order;
coalescing before the sort would pull the final aggregate into one task.
One writer is fine because the report grows with ads, sites and
frequencies, not with users or views.

Spark's file commit protocol stages task output under ``_temporary`` and
moves it on job commit, so a writer stopped mid-way leaves no part file:
an overwrite rerun replaces the folder, and an append run adds exactly one
complete file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer options of the report file: tab-separated with a header line.
REPORT_CSV_OPTIONS = {"sep": "\t", "header": "true"}

WRITE_MODES = ("overwrite", "append")


def write_report(report: DataFrame, path: str, mode: str) -> None:
    """Writes ``report`` as one part file under ``path``.

    ``mode`` is required: "overwrite" replaces the folder, "append" adds a
    file per run and keeps earlier ones (counts are not merged).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    report.coalesce(1).write.mode(mode).options(**REPORT_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads report files back, each file's header line skipped."""
    return spark.read.options(**REPORT_CSV_OPTIONS).schema(schema).csv(path)
