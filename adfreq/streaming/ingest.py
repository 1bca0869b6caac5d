"""Ingesting log files as they land in a folder.

The text file source remembers every file it has taken by path, so each
file is read once even if it lands again under the same name.  Parsed rows
go to a Parquet file sink partitioned by the GUID test and the view day; the sink's commit
log makes each micro-batch's files visible exactly once, and readers of the
output folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfreq.jobs.ingest import PARTITIONS, flag_valid_rows
from adfreq.sources.ad_log import parse_log_lines
from adfreq.streaming.runner import EVERY_FILE


def start_log_ingest(
    spark: SparkSession,
    log_folder: str,
    root: str,
    line_sep: str = "\n",
    files_per_batch: int | None = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Watches ``log_folder`` and appends parsed rows under ``root`` (read
    them with adfreq.jobs.ingest.read_ingested).  A batch takes up to
    ``files_per_batch`` of the files that have landed, since starting and
    committing one takes longer than parsing a usual log file."""
    reader = spark.readStream.options(**EVERY_FILE).option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(log_folder).select(F.col("value").alias("line"))
    writer = (
        flag_valid_rows(parse_log_lines(lines))
        .writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("checkpointLocation", f"{root.rstrip('/')}_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(root)
