"""Sketch-based answers for quick looks at log scale.

Each runs as an ordinary grouped aggregate whose buffer is a bounded-size
sketch, merged partially on the map side before the shuffle, so memory per
group stays fixed however many rows or users a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.operators.frequency import (
    filter_high_frequency,
    frequency_histogram,
    report_order,
    user_frequency,
)
from adfreq.plans.common import ad_views, valid_impressions

# HLL sketch size: 2^12 buckets, relative standard error about 1.6%, so about
# 99% of estimates fall within 5% and all within 15%.  Small groups stay in
# the sketch's exact list mode.
REACH_LG_K = 12

# Percentile summary accuracy: rank error at most n / 1000.
PERCENTILE_ACCURACY = 1000

# Frequent-items sketch per site, tracking up to 10,000 items; its count
# error bound is a few parts in ten thousand of the site's views, well under
# the 0.25% the cut below needs (the tests check the bound against exact
# counts).  It returns its 200 highest estimates.  That
# list cannot miss a user that must be reported: such a user's estimate is
# at least 0.75% of the site's views, and every item ranked above it then
# truly holds at least 0.5%; 200 other such items plus this one would hold
# more than all views.
HEAVY_CANDIDATES = 200
HEAVY_TRACKED = 10000


def approx_reach(log: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated distinct GUID strings per ad and site from an HLL sketch."""
    return (
        valid_impressions(log)
        .groupBy("ad_id", "site_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("guid", lg_k)).alias("approx_reach"))
    )


def approx_reach_per_ad_site(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per ad and site (HLL sketch)."""
    return approx_reach(ad_views(spark, folder))


def frequency_percentiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per ad and site: exact user count and approximate 50th, 90th and 99th
    percentile of views per user."""
    per_user = user_frequency(valid_impressions(log))
    q = F.percentile_approx("frequency", [0.5, 0.9, 0.99], accuracy)
    return (
        per_user.groupBy("ad_id", "site_id")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
        .select(
            "ad_id", "site_id", "users",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def approx_frequency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users and approximate 50th, 90th and 99th percentile of views per user, per ad and site."""
    return frequency_percentiles(ad_views(spark, folder))


def heavy_users(
    log: DataFrame,
    share: float = 0.01,
    floor: float = 0.005,
    candidates: int = HEAVY_CANDIDATES,
    tracked: int = HEAVY_TRACKED,
) -> DataFrame:
    """Per site, the GUIDs holding at least ``share`` of the site's valid
    views, found in one pass with a frequent-items sketch per site.

    The cut is halfway between ``floor`` and ``share``: with the sketch's
    count error below half that gap, every GUID at ``share`` or more is kept
    and none below ``floor``.
    """
    cut = (share + floor) / 2
    per_site = (
        valid_impressions(log)
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.expr(f"approx_top_k(guid, {candidates}, {tracked})").alias("top"),
        )
    )
    return (
        per_site.select("site_id", "views", F.explode("top").alias("t"))
        .select("site_id", F.col("t.item").alias("guid"), F.col("t.count").cast("bigint").alias("est_views"),
                "views")
        .where(F.col("est_views") >= F.col("views") * F.lit(cut))
        .select("site_id", "guid", "est_views")
    )


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the users holding at least 1% of its valid views, with estimated views."""
    return heavy_users(ad_views(spark, folder))


# Share of users kept by the sampled report: users whose GUID hashes into the
# lowest SAMPLE_BUCKETS * fraction of SAMPLE_BUCKETS buckets.
SAMPLE_BUCKETS = 10000


def sampled_report(log: DataFrame, fraction: float = 0.1, threshold: int = 5, seed: int = 42) -> DataFrame:
    """High-frequency report estimated from a sample of users.

    Sampling is by user, not by row: a user is in the sample when a seeded
    hash of the GUID falls in the lowest ``fraction`` of buckets, so all of a
    sampled user's views are kept and their frequencies are exact.  Only the
    sampled users' rows are shuffled.  est_users scales the sampled count by
    ``1 / fraction``.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "guid"), F.lit(SAMPLE_BUCKETS))
    kept = valid_impressions(log).where(bucket < F.lit(int(fraction * SAMPLE_BUCKETS)))
    return (
        user_frequency(kept)
        .transform(filter_high_frequency, threshold)
        .transform(frequency_histogram, total_name="sampled_users")
        .withColumn("est_users", F.col("sampled_users") / F.lit(fraction))
        .orderBy(*report_order())
    )


def sampled_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report estimated from a 10% sample of users."""
    return sampled_report(ad_views(spark, folder))
