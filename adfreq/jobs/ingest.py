"""Loading delivered log files into the impressions table.

Parsed rows are written once, partitioned first by whether the GUID passed
the test and then by the calendar day of the view:
``{root}/guid_ok=true/view_day=2026-02-03/`` holds that day's impressions,
``{root}/guid_ok=false/...`` the quarantine beside them, and rows whose
timestamp is not a strict view time sit under the null day partition.  One
scan of the files and one write serve both tables, every parsed row lands in
exactly one of them, and readers asking for a range of days read only those
folders (partition pruning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.functions.guid import is_valid_guid
from adfreq.functions.text import strict_view_time
from adfreq.schema import LOG_FIELDS
from adfreq.sources.ad_log import parse_log_lines, read_log_lines

FLAG = "guid_ok"
DAY = "view_day"
PARTITIONS = [FLAG, DAY]


def flag_valid_rows(parsed: DataFrame) -> DataFrame:
    """The parsed log with its partition columns: the GUID test result and
    the day of a strict view time (null for other timestamps)."""
    return parsed.withColumn(FLAG, is_valid_guid("guid")).withColumn(
        DAY, F.to_date(strict_view_time(F.col("timestamp")))
    )


def ingest_ad_log(
    spark: SparkSession, input_path: str, root: str, line_sep: str = "\n", mode: str = "errorifexists"
) -> None:
    """Parses every log file under ``input_path`` and writes the impressions
    and quarantine tables under ``root``.  By default an existing ``root`` is
    an error; pass ``mode="overwrite"`` to replace it."""
    parsed = parse_log_lines(read_log_lines(spark, input_path, line_sep))
    # The writer sorts by the partition columns anyway; adding ad and site to
    # that local sort clusters each day's files by ad, so row-group statistics
    # let readers filtering on an ad skip most of a day.
    (
        flag_valid_rows(parsed)
        .sortWithinPartitions(*PARTITIONS, "ad_id", "site_id")
        .write.mode(mode).partitionBy(*PARTITIONS).parquet(root)
    )


def read_ingested(
    spark: SparkSession,
    root: str,
    valid: bool = True,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """The impressions table (``valid=True``) or the quarantine, 41 columns.

    With ``first_day`` / ``last_day`` only those days' folders are read;
    untimed rows are then left out.  Reading through the root lets a
    streaming file sink's commit log decide which files count.
    """
    rows = spark.read.parquet(root).where(F.col(FLAG) == F.lit(valid))
    if first_day is not None:
        rows = rows.where(F.col(DAY) >= F.lit(first_day.isoformat()).cast("date"))
    if last_day is not None:
        rows = rows.where(F.col(DAY) <= F.lit(last_day.isoformat()).cast("date"))
    return rows.select(*LOG_FIELDS)
