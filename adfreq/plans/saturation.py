"""Whether more views of an ad find new users or repeat to the same ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches
from adfreq.functions.text import strict_view_time
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.schema import EXPOSURE_KEY


def exclusive_reach(log: DataFrame) -> DataFrame:
    """Per ad and site: users reached, and those of them who saw the ad on no
    other site.  Null ads and sites are values of their own."""
    seen = log.select(*EXPOSURE_KEY).where(guid_matches("guid")).distinct()
    # Without repeats, a user has at most one row per site here.
    sites = F.count(F.lit(1)).over(Window.partitionBy("ad_id", "guid"))
    return seen.withColumn("sites", sites).groupBy("ad_id", "site_id").agg(
        F.count(F.lit(1)).alias("reach"), F.count_if(F.col("sites") == 1).alias("exclusive_reach")
    )


def exclusive_site_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and site, users reached and users who saw the ad on no other site."""
    return exclusive_reach(ad_views(spark, folder))


EXCLUSIVE_SITE_REACH_SQL = f"""
WITH seen AS (SELECT DISTINCT ad_id, site_id, guid FROM ad_views WHERE {GUID_TEST_SQL}),
counted AS (SELECT *, count(*) OVER (PARTITION BY ad_id, guid) AS sites FROM seen)
SELECT ad_id, site_id, count(*) AS reach, count(*) FILTER (sites = 1) AS exclusive_reach
FROM counted GROUP BY ad_id, site_id
"""


def view_intervals(log: DataFrame, threshold: int = 5) -> DataFrame:
    """Per ad, site and whether its users have more than ``threshold`` views
    there: the number of intervals between a user's consecutive views, their
    median and 90th percentile in seconds.

    Views without a strict view time count towards the threshold only.  Views
    in the same second are counted before they are put in order, so a user with
    very many views has at most one row per second.
    """
    time = strict_view_time(F.col("timestamp")).alias("t")
    seconds = log.where(guid_matches("guid")).select(*EXPOSURE_KEY, time).groupBy(*EXPOSURE_KEY, "t").agg(
        F.count(F.lit(1)).alias("n")
    )
    user = Window.partitionBy(*EXPOSURE_KEY)
    gaps = seconds.select(
        "ad_id", "site_id", "t", "n", (F.sum("n").over(user) > threshold).alias("over_five"),
        F.lead("t").over(user.orderBy("t")).alias("following"),
    ).where("t IS NOT NULL")

    def gap(seconds: Column, times: Column) -> Column:
        return F.struct(seconds.cast("long").alias("seconds"), times.cast("long").alias("times"))

    same, after = gap(F.lit(0), F.col("n") - 1), gap(F.timestamp_diff("SECOND", "t", "following"), F.lit(1))
    gaps = gaps.select("ad_id", "site_id", "over_five", F.inline(F.array(same, after)))
    group = ("ad_id", "site_id", "over_five")
    lengths = gaps.where("seconds IS NOT NULL AND times > 0").groupBy(*group, "seconds").agg(F.sum("times").alias("times"))

    # Each distinct length with the intervals up to it gives exact percentiles.
    up_to = F.sum("times").over(Window.partitionBy(*group).orderBy("seconds"))
    total = F.sum("times").over(Window.partitionBy(*group))
    return lengths.select(*group, "seconds", up_to.alias("up_to"), total.alias("total")).groupBy(*group).agg(
        F.max("total").alias("intervals"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("seconds"))).alias("p90_seconds"),
    )


def repeat_view_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Time between a user's consecutive views of an ad on a site, for users above five views and the rest."""
    return view_intervals(ad_views(spark, folder))


REPEAT_VIEW_INTERVAL_SQL = f"""
WITH v AS (
  SELECT ad_id, site_id, guid, count(*) OVER (PARTITION BY ad_id, site_id, guid) > 5 AS over_five,
         CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM ad_views WHERE {GUID_TEST_SQL}),
g AS (
  SELECT ad_id, site_id, over_five,
         date_diff('second', t, lead(t) OVER (PARTITION BY ad_id, site_id, guid ORDER BY t)) AS seconds
  FROM v WHERE t IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, site_id, over_five ORDER BY seconds) AS i,
         count(*) OVER (PARTITION BY ad_id, site_id, over_five) AS n
  FROM g WHERE seconds IS NOT NULL)
SELECT ad_id, site_id, over_five, max(n) AS intervals,
       max(seconds) FILTER (i = (n + 1) // 2) AS median_seconds,
       max(seconds) FILTER (i = (9 * n + 9) // 10) AS p90_seconds
FROM r GROUP BY ad_id, site_id, over_five
"""

STEPS = 100  # halvings, enough for the last bit of a double


def forecast_reach(log: DataFrame, growth: float = 2.0) -> DataFrame:
    """Per ad: views, users reached, and the users it would reach with
    ``growth`` times its views.

    Views per user, over all users of the log, are taken to follow a negative
    binomial distribution with the ad's mean m and the dispersion k at which the
    share of users not reached is right.  With x = m / k that means
    ln(1 + x) / x = -ln(1 - reach / users) / m, whose left side falls from 1 to 0
    as x grows, so x is found by halving.  No forecast (null) if no k fits, as
    when nobody saw the ad twice.
    """
    per_user = log.select("ad_id", "guid").where(guid_matches("guid")).groupBy("ad_id", "guid").agg(
        F.count(F.lit(1)).alias("n")
    )
    ads = per_user.groupBy("ad_id").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("reach"))
    users = log.where(guid_matches("guid")).agg(F.count_distinct("guid")).scalar()
    ads = ads.withColumn("users", users)
    mean = F.col("views") / F.col("users")
    ads = ads.withColumn("share", F.when(F.col("reach") < F.col("users"), -F.log1p(-F.col("reach") / F.col("users")) / mean))

    def halved(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        x = F.exp(middle)
        larger = F.log1p(x) / x > F.col("share")
        return F.struct(
            F.when(larger, middle).otherwise(bounds["low"]).alias("low"),
            F.when(larger, bounds["high"]).otherwise(middle).alias("high"),
        )

    start = F.struct(F.lit(-40.0).alias("low"), F.lit(60.0).alias("high"))
    x = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halved, lambda bounds: F.exp(bounds["low"]))
    ads = ads.withColumn("x", F.when(F.col("share") < 1, x))
    reached = -F.expm1(-mean / F.col("x") * F.log1p(growth * F.col("x")))
    return ads.select("ad_id", "views", "reach", (F.col("users") * reached).alias("forecast_reach"))


def reach_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Users each ad would reach with twice its views."""
    return forecast_reach(ad_views(spark, folder))
