"""Counting views per user and users per frequency.

All counts are plain grouped aggregates.  Spark runs each as a partial
aggregate before the shuffle and a final one after it, so a user with
thousands of views, or a site with a tenth of the traffic, sends at most one
partial row per map task across the network; no salting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfreq.schema import EXPOSURE_KEY

REPORT_KEY = ["ad_id", "site_id"]


def views_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_column: str | None = None,
    name: str = "frequency",
) -> DataFrame:
    """One row per distinct key with the number of its rows.

    Null key values form their own groups.  With ``count_column`` only rows
    where that column is not null are counted (an empty string counts), so a
    group can reach zero and still appear.
    """
    counted = F.count(F.lit(1)) if count_column is None else F.count(count_column)
    return df.groupBy(*keys).agg(counted.alias(name))


def user_frequency(df: DataFrame, count_column: str | None = None) -> DataFrame:
    """Views per ad, site and user: ad_id, site_id, guid, frequency."""
    return views_per_key(df, EXPOSURE_KEY, count_column)


def user_counts(df: DataFrame) -> DataFrame:
    """Views and URL-bearing views per ad, site and user in one aggregate:
    ad_id, site_id, guid, frequency, url_frequency.  Both published reports,
    and every per-user summary, can be derived from this one table."""
    return df.groupBy(*EXPOSURE_KEY).agg(
        F.count(F.lit(1)).alias("frequency"), F.count("site_url").alias("url_frequency")
    )


def filter_high_frequency(df: DataFrame, threshold: int = 5) -> DataFrame:
    """Keeps groups seen strictly more than ``threshold`` times (5 is out, 6 is in)."""
    return df.where(F.col("frequency") > F.lit(threshold))


def frequency_histogram(
    df: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    total_name: str = "total_users",
) -> DataFrame:
    """Users per key and exact frequency: one row per (keys..., frequency)
    that occurs, counting the per-user rows there.  Buckets are exact, not
    cumulative."""
    return (
        df.groupBy(*keys, "frequency")
        .agg(F.count(F.lit(1)).alias(total_name))
    )


def report_order(keys: Sequence[str] = REPORT_KEY) -> list[Column]:
    """Highest frequency first, then the keys ascending with nulls first."""
    return [F.col("frequency").desc()] + [F.col(k).asc_nulls_first() for k in keys]


def sort_by_frequency(df: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Orders a report by frequency, highest first; ties by the keys, so the
    order is total and a rerun writes the same file."""
    return df.orderBy(*report_order(keys))


def name_report_columns(df: DataFrame, total_name: str = "total_users") -> DataFrame:
    """Gives the report its published column names and order."""
    last = [c for c in df.columns if c not in ("ad_id", "site_id", "frequency")][0]
    return df.select("ad_id", "site_id", "frequency", F.col(last).alias(total_name))


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based gapless position in the given total order.

    A global row_number() window would pull every row into one task.  Here
    the rows are range-partitioned and sorted by Spark, each row takes its
    partition id and index from monotonically_increasing_id(), and one small
    aggregate gives each partition's row count.  Offsets come from a window
    over that table, whose size is the number of partitions, not rows.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    ranked = ranked.checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_part", "_idx", "_offset")
    )
