"""Per-day high-frequency counts from a stream, with bounded lateness.

A view is accepted when it is at most ``lateness`` behind the latest view
time of earlier batches; views further behind are not counted.  Open days
keep per-user counts in a snapshot state table.  Once the latest time is
more than ``lateness`` past a day's end, no acceptable view can reach that
day, so its report rows move to an append-only table of closed days and its
counts leave the state with the next batch.  State therefore holds only the last few days,
however long the stream runs.

Spark's event-time watermark bounds state the same way (see
adfreq.streaming.overexposure.stream_daily_overexposure, which keeps the
per-day report that way), but an update-mode aggregate may still count rows
behind the watermark.  The explicit rule here is for when late views must be
dropped: it makes the accepted set of views exact and independent of batch
timing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfreq.functions.guid import guid_matches
from adfreq.functions.text import strict_view_time
from adfreq.operators.frequency import filter_high_frequency, frequency_histogram
from adfreq.schema import DAY_EXPOSURE_KEY, DAY_REPORT_KEY, EXPOSURE_KEY
from adfreq.sinks.versioned import VersionedTable
from adfreq.streaming.runner import read_view_stream, run_until_done, start_batches

COUNTS_DDL = (
    "view_day date, ad_id string, site_id string, guid string, frequency bigint, late bigint, latest timestamp_ntz"
)
REPORT_DDL = "view_day date, ad_id string, site_id string, frequency bigint, total_users bigint"
CLOCK_DDL = "latest timestamp_ntz, open_from date"
# A batch is read with every column of its stream, used or not, so the stream has these only.
VIEW_COLUMNS = [*EXPOSURE_KEY, "timestamp"]


def timed_views(rows: DataFrame) -> DataFrame:
    """Valid rows with a strict view time: view_time, view_day and the key."""
    return (
        rows.select("ad_id", "site_id", "guid", strict_view_time(F.col("timestamp")).alias("view_time"))
        .where(guid_matches("guid") & F.col("view_time").isNotNull())
        .withColumn("view_day", F.to_date("view_time"))
    )


def day_report(counts: DataFrame, threshold: int = 5) -> DataFrame:
    return (
        counts.transform(filter_high_frequency, threshold)
        .transform(frequency_histogram, DAY_REPORT_KEY)
    )


def _literal(value: dt.date | None, kind: str) -> Column:
    return F.lit(value and value.isoformat()).cast(kind)


class DailyFrequencyStream:
    """``foreachBatch`` processor for the per-day report with a lateness bound."""

    def __init__(self, spark: SparkSession, root: str, lateness: dt.timedelta = dt.timedelta(days=4),
                 threshold: int = 5):
        self.spark = spark
        self.lateness = lateness
        self.threshold = threshold
        self.counts = VersionedTable(spark, f"{root}/open_counts")
        self.closed = VersionedTable(spark, f"{root}/closed_days")
        self.clock = VersionedTable(spark, f"{root}/clock")
        self.dropped = VersionedTable(spark, f"{root}/dropped")
        if not self.counts.committed_versions():
            self.counts.commit(spark.createDataFrame([], COUNTS_DDL), 0)
            self.clock.commit(spark.createDataFrame([(None, None)], CLOCK_DDL), 0)

    def _base(self, version: int) -> int:
        return self.counts.latest_below(version)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.counts.is_committed(version) and self.clock.is_committed(version):
            return
        base = self._base(version)
        latest_before = self._clock(base)["latest"]
        accepted = F.lit(True)
        if latest_before is not None:
            # Views further behind the latest time already seen are ignored;
            # how many, per view day, is kept for the operators.
            accepted = F.col("view_time") >= _literal(latest_before - self.lateness, "timestamp_ntz")
        # The stored counts and the batch meet in one aggregate, so the batch is
        # read once; all that follows reads the snapshot this writes.
        views = timed_views(batch).select(
            *DAY_EXPOSURE_KEY, accepted.cast("bigint").alias("frequency"), (~accepted).cast("bigint").alias("late"),
            F.col("view_time").alias("latest"),
        )
        stored = self._open_counts(base).withColumns({"late": F.lit(0).cast("bigint"), "latest": _literal(None, "timestamp_ntz")})
        self.counts.commit(
            stored.unionByName(views).groupBy(*DAY_EXPOSURE_KEY)
            .agg(F.sum("frequency").alias("frequency"), F.sum("late").alias("late"), F.max("latest").alias("latest")),
            version,
        )
        merged = self._counts(version)
        batch_latest = merged.agg(F.max("latest")).first()[0]
        latest = max([t for t in (latest_before, batch_latest) if t is not None], default=None)
        if latest_before is not None:
            self.dropped.commit(
                merged.where(F.col("late") > 0).groupBy("view_day").agg(F.sum("late").alias("dropped_views")), version
            )
        # A day is closed when its end lies more than the lateness bound before
        # the latest view time.
        open_from = None if latest is None else (latest - self.lateness).date()
        self.closed.commit(day_report(merged.where(F.col("view_day") < _literal(open_from, "date")), self.threshold), version)
        self.clock.commit(
            self.spark.range(0, 1, 1, 1).select(
                _literal(latest, "timestamp_ntz").alias("latest"), _literal(open_from, "date").alias("open_from")
            ),
            version,
        )

    def _clock(self, version: int) -> Row:
        return self.spark.read.schema(CLOCK_DDL).parquet(self.clock.path(version)).first()

    def _counts(self, version: int) -> DataFrame:
        return self.spark.read.schema(COUNTS_DDL).parquet(self.counts.path(version))

    def _open_counts(self, version: int) -> DataFrame:
        """Counts of the days still open after batch ``version``."""
        counts = self._counts(version).where(F.col("frequency") > 0).select(*DAY_EXPOSURE_KEY, "frequency")
        open_from = self._clock(version)["open_from"]
        return counts if open_from is None else counts.where(F.col("view_day") >= _literal(open_from, "date"))

    def dropped_views(self) -> DataFrame:
        """Views ignored as too late, per view day, summed over all batches."""
        paths = self.dropped.committed_paths()
        if not paths:
            return self.spark.createDataFrame([], "view_day date, dropped_views bigint")
        return (
            self.spark.read.schema("view_day date, dropped_views bigint").parquet(*paths)
            .groupBy("view_day").agg(F.sum("dropped_views").alias("dropped_views"))
        )

    def report(self) -> DataFrame:
        """Closed days' rows plus the open days' current rows."""
        open_rows = day_report(self._open_counts(self.clock.latest_version()), self.threshold)
        closed = self.closed.committed_paths()
        if not closed:
            return open_rows
        return self.spark.read.schema(REPORT_DDL).parquet(*closed).unionByName(open_rows)


def start_daily_frequency(
    spark: SparkSession, source_folder: str, root: str,
    lateness: dt.timedelta = dt.timedelta(days=4), files_per_batch: int | None = None,
    processing_time: str | None = "1 minute",
) -> tuple[StreamingQuery, DailyFrequencyStream]:
    """Starts the per-day report with the explicit lateness rule; returns the
    running query and its processor (read results with ``report()``)."""
    processor = DailyFrequencyStream(spark, root, lateness)
    query = start_batches(
        read_view_stream(spark, source_folder, files_per_batch).select(*VIEW_COLUMNS), processor, f"{root}/checkpoint",
        available_now=processing_time is None, processing_time=processing_time,
    )
    return query, processor


def stream_daily_frequency(
    spark: SparkSession, source_folder: str, root: str,
    lateness: dt.timedelta = dt.timedelta(days=4), files_per_batch: int | None = 1,
) -> DataFrame:
    """Per-day report over every file landed in ``source_folder``, then stops."""
    query, processor = start_daily_frequency(spark, source_folder, root, lateness, files_per_batch, None)
    run_until_done(query)
    return processor.report()


def stream_late_view_drop(
    spark: SparkSession, source_folder: str, root: str,
    lateness: dt.timedelta = dt.timedelta(hours=1), files_per_batch: int | None = 1,
) -> DataFrame:
    """Per-day high-frequency report from streamed views with a short
    lateness limit: a view more than ``lateness`` behind the latest view
    time of earlier batches is not counted."""
    return stream_daily_frequency(spark, source_folder, root, lateness, files_per_batch)
