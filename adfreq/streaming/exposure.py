"""Stored per-user exposure counts kept current from a stream.

The state table holds, per (ad, site, guid), views, views with a URL, and
the first and last view time.  Each micro-batch reads the latest state
committed before it, merges its rows (a union and one grouped aggregate, as
in adfreq.plans.state), and commits snapshot ``batch_id + 1``; a replayed
batch finds its snapshot committed and changes nothing.  Keys taken from the
starting table are pinned, so their first_seen stays as stored; for keys
first seen in the stream, first_seen is the earliest streamed view whatever
the batch boundaries.

For the high-frequency report and alerts, which need only the keys above
the threshold, see adfreq.streaming.overexposure: it keeps per-key counts in
Spark's state store instead of rewriting a table of every key per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfreq.plans.state import PINNED, STATE_COLUMNS, merge_exposure_counts
from adfreq.schema import EXPOSURE_KEY, EXPOSURE_STATE_SCHEMA
from adfreq.sinks.versioned import VersionedTable
from adfreq.streaming.runner import read_view_stream, run_until_done, start_batches


# A batch is read with every column of its stream, used or not, so the stream has these only.
VIEW_COLUMNS = [*EXPOSURE_KEY, "site_url", "timestamp"]


class ExposureStateStream:
    """``foreachBatch`` processor folding ad log rows into exposure state."""

    def __init__(self, spark: SparkSession, root: str, initial_state: DataFrame | None = None):
        self.spark = spark
        self.state = VersionedTable(spark, f"{root}/state")
        if not self.state.committed_versions():
            start = initial_state if initial_state is not None else spark.createDataFrame([], EXPOSURE_STATE_SCHEMA)
            self.state.commit(start.select(*STATE_COLUMNS, F.col("first_seen").isNotNull().alias(PINNED)), 0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.state.is_committed(version):
            return
        base = self.state.read(self.state.latest_below(version))
        self.state.commit(merge_exposure_counts(base, batch, keep_pins=True), version)

    def latest_state(self) -> DataFrame:
        return self.state.read().select(*STATE_COLUMNS)


def start_exposure_state(
    spark: SparkSession,
    source_folder: str,
    root: str,
    initial_state: DataFrame | None = None,
    files_per_batch: int | None = None,
    processing_time: str | None = "1 minute",
) -> tuple[StreamingQuery, ExposureStateStream]:
    """Starts folding files landed in ``source_folder`` into the state table
    under ``root``; returns the running query and its processor.  With
    ``processing_time=None`` it processes what has landed and stops."""
    processor = ExposureStateStream(spark, root, initial_state)
    query = start_batches(
        read_view_stream(spark, source_folder, files_per_batch).select(*VIEW_COLUMNS), processor, f"{root}/checkpoint",
        available_now=processing_time is None, processing_time=processing_time,
    )
    return query, processor


def stream_exposure_state(
    spark: SparkSession,
    source_folder: str,
    root: str,
    initial_state: DataFrame | None = None,
    files_per_batch: int | None = 1,
) -> ExposureStateStream:
    """Processes every file landed in ``source_folder`` into the state table
    under ``root`` and stops; restarting with the same ``root`` resumes from
    its checkpoint."""
    query, processor = start_exposure_state(spark, source_folder, root, initial_state, files_per_batch, None)
    run_until_done(query)
    return processor
