"""How an ad's audience changes over time, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.plans.capping import VIEW_TIME_SQL, timed_views
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.session import new_work_folder

# 2^13 hashes at most for each ad and week, about 64 KB.  The standard error of a
# count is then about 1.1% of the users hashed, and audiences of up to 8192 users
# are exact.
LOG2_ENTRIES = 13


def weekly_audiences(log: DataFrame, log2_entries: int = LOG2_ENTRIES) -> DataFrame:
    """One theta sketch of its users for each ad and week (starting Monday), from
    the valid views with a strict view time: ad_id, week_start, audience.  Users
    are GUID strings; null is an ad of its own."""
    week = F.trunc(F.to_date("t"), "week").alias("week_start")
    return timed_views(log).groupBy("ad_id", week).agg(F.theta_sketch_agg("guid", log2_entries).alias("audience"))


def audience_changes(audiences: DataFrame) -> DataFrame:
    """Estimated users of each ad and week, those new since the week before and
    those lost since then, from the output of ``weekly_audiences`` alone.  After a
    week without views all users are new and none is lost."""
    ad = Window.partitionBy("ad_id").orderBy("week_start")
    follows = F.lag("week_start").over(ad) == F.date_sub("week_start", 7)
    before = audiences.withColumn("before", F.when(follows, F.lag("audience").over(ad)))

    def only(some: str, others: str):
        return F.theta_sketch_estimate(F.theta_difference(some, others))

    users = F.theta_sketch_estimate("audience")
    return before.select(
        "ad_id", "week_start", users.alias("users"), F.coalesce(only("audience", "before"), users).alias("gained"),
        F.coalesce(only("before", "audience"), F.lit(0).cast("long")).alias("lost"),
    )


def weekly_audience_change(spark: SparkSession, folder: str) -> DataFrame:
    """Users each ad gained and lost week over week, estimated from stored sketches."""
    path = new_work_folder(spark, "weekly_audiences")
    weekly_audiences(ad_views(spark, folder)).write.partitionBy("week_start").parquet(path)
    return audience_changes(spark.read.schema("ad_id string, audience binary, week_start date").parquet(path))


# The exact numbers that the sketches estimate.
WEEKLY_AUDIENCE_CHANGE_SQL = f"""
WITH v AS (SELECT ad_id, guid, {VIEW_TIME_SQL} AS t FROM ad_views WHERE {GUID_TEST_SQL}),
u AS (SELECT DISTINCT ad_id, guid, CAST(date_trunc('week', t) AS DATE) AS week FROM v WHERE t IS NOT NULL),
g AS (SELECT a.ad_id, a.week, count(*) AS users, count(*) FILTER (b.guid IS NULL) AS gained
      FROM u a LEFT JOIN u b ON a.ad_id IS NOT DISTINCT FROM b.ad_id AND a.guid = b.guid AND b.week = a.week - 7 GROUP BY ALL)
SELECT g.ad_id, g.week AS week_start, g.users, g.gained, coalesce(p.users, 0) - (g.users - g.gained) AS lost
FROM g LEFT JOIN g p ON g.ad_id IS NOT DISTINCT FROM p.ad_id AND p.week = g.week - 7
"""
