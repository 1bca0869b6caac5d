"""Stored per-user exposure counts, merged with new views.

The state holds one row per (ad, site, GUID): views, views with a URL, and
the first and last view time.  A merge is a union of the old state with the
new valid rows followed by one grouped aggregate: no join, one shuffle on the
key, partial aggregation before it, and null keys grouping as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches
from adfreq.functions.text import strict_view_time
from adfreq.operators.frequency import (
    filter_high_frequency,
    frequency_histogram,
    sort_by_frequency,
)
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.schema import EXPOSURE_KEY, EXPOSURE_STATE_SCHEMA
from adfreq.session import new_work_folder
from adfreq.sinks.versioned import VersionedTable
from adfreq.sources.tables import read_table

STATE_COLUMNS = [f.name for f in EXPOSURE_STATE_SCHEMA.fields]


PINNED = "pinned"


def merge_exposure_counts(state: DataFrame, log: DataFrame, keep_pins: bool = False) -> DataFrame:
    """New state: old counts plus the valid rows of ``log``.

    frequency and url_frequency add up; last_seen is the latest of old and
    new times.  first_seen keeps a stored value, else takes the earliest new
    view time.  A view time is timestamp text exactly 'YYYY-MM-DD HH:MM:SS';
    other text has none.  Keys absent from ``log`` keep their row unchanged.

    When ``state`` has a boolean ``pinned`` column, only pinned rows keep
    their first_seen; unpinned rows were built from earlier batches of the
    same stream, so their first_seen is combined with the new times by
    minimum.  That makes a stream folded batch by batch end where one merge
    of the whole stream would, whatever the batch boundaries or the order of
    views.  ``keep_pins`` returns the column for the next merge.
    """
    # A row stored without a view time has nothing to keep: the first view with
    # a time fills it, in whichever batch that comes.
    pinned = (F.col(PINNED) if PINNED in state.columns else F.lit(True)) & F.col("first_seen").isNotNull()
    old = state.select(
        *EXPOSURE_KEY,
        F.col("frequency").cast("bigint").alias("n"),
        F.col("url_frequency").cast("bigint").alias("n_url"),
        F.when(pinned, F.col("first_seen")).alias("pinned_first"),
        F.when(~pinned, F.col("first_seen")).alias("first"),
        F.col("last_seen").alias("last"),
        pinned.alias(PINNED),
    )
    view_time = strict_view_time(F.col("timestamp"))
    new = log.where(guid_matches("guid")).select(
        *EXPOSURE_KEY,
        F.lit(1).cast("bigint").alias("n"),
        F.when(F.col("site_url").isNotNull(), 1).otherwise(0).cast("bigint").alias("n_url"),
        F.lit(None).cast("timestamp_ntz").alias("pinned_first"),
        view_time.alias("first"),
        view_time.alias("last"),
        F.lit(False).alias(PINNED),
    )
    merged = (
        old.unionByName(new)
        .groupBy(*EXPOSURE_KEY)
        .agg(
            F.sum("n").alias("frequency"),
            F.sum("n_url").alias("url_frequency"),
            F.when(F.max(PINNED), F.max("pinned_first")).otherwise(F.min("first")).alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.max(PINNED).alias(PINNED),
        )
    )
    return merged.select(*STATE_COLUMNS, *([PINNED] if keep_pins else []))


def upsert_exposure_counts(
    spark: SparkSession,
    store: VersionedTable,
    batch: DataFrame,
    version: int,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Merges ``batch`` into the stored state as snapshot ``version``.

    The base is the latest committed snapshot below ``version`` (or
    ``initial_state`` when there is none).  If ``version`` is already
    committed nothing is written, so rerunning a batch leaves the state as it
    was; a writer stopped before its commit leaves the previous snapshot as
    the readable state.
    """
    if not store.is_committed(version):
        below = [v for v in store.committed_versions() if v < version]
        if below:
            base = store.read(below[-1])
        elif initial_state is not None:
            base = initial_state
        else:
            base = spark.createDataFrame([], EXPOSURE_STATE_SCHEMA)
        store.commit(merge_exposure_counts(base, batch), version)
    return store.read(version)


def user_frequency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored January counts merged with February's views, written as a new
    snapshot of the state table and read back from it."""
    store = VersionedTable(spark, new_work_folder(spark, "exposure_state"))
    store.commit(read_table(spark, folder, "exposure_counts").select(*STATE_COLUMNS), 0)
    return upsert_exposure_counts(spark, store, ad_views(spark, folder), 1)


def incremental_report(state: DataFrame, threshold: int = 5) -> DataFrame:
    """High-frequency report over merged state: users per ad, site and total
    frequency above the threshold, highest first."""
    return (
        state.select(*EXPOSURE_KEY, "frequency")
        .transform(filter_high_frequency, threshold)
        .transform(frequency_histogram)
        .transform(sort_by_frequency)
    )


def incremental_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over stored January counts merged with February's views."""
    return incremental_report(
        merge_exposure_counts(read_table(spark, folder, "exposure_counts"), ad_views(spark, folder))
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the merge computes.

_VIEW_TIME = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END"
)

USER_FREQUENCY_UPSERT_SQL = f"""
WITH n AS (SELECT ad_id, site_id, guid, count(*) AS f, count(site_url) AS fu,
                  min({_VIEW_TIME}) AS t0, max({_VIEW_TIME}) AS t1
           FROM ad_views WHERE {GUID_TEST_SQL} GROUP BY ad_id, site_id, guid)
SELECT coalesce(o.ad_id, n.ad_id) AS ad_id, coalesce(o.site_id, n.site_id) AS site_id,
       coalesce(o.guid, n.guid) AS guid,
       coalesce(o.frequency, 0) + coalesce(n.f, 0) AS frequency,
       coalesce(o.url_frequency, 0) + coalesce(n.fu, 0) AS url_frequency,
       coalesce(o.first_seen, n.t0) AS first_seen,
       CASE WHEN o.last_seen IS NULL THEN n.t1 WHEN n.t1 IS NULL THEN o.last_seen
            ELSE greatest(o.last_seen, n.t1) END AS last_seen
FROM exposure_counts o FULL OUTER JOIN n
  ON o.ad_id IS NOT DISTINCT FROM n.ad_id AND o.site_id IS NOT DISTINCT FROM n.site_id
 AND o.guid = n.guid
"""

INCREMENTAL_REPORT_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_users
FROM ({USER_FREQUENCY_UPSERT_SQL}) s WHERE frequency > 5
GROUP BY ad_id, site_id, frequency
ORDER BY frequency DESC, ad_id ASC NULLS FIRST, site_id ASC NULLS FIRST
"""
