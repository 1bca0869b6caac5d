"""Sets of ads that over-expose the same users, so that one cap can cover them.

A set of ads counts if no further ad could join it without losing users.  Such a
set is what the over-exposing ads of two or more users have in common.  So the
search starts from the users' own sets and intersects what it finds with them
until nothing new comes up.  Subsets of a set with the same users never appear,
however many ads an automated user was over-exposed to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.operators.frequency import filter_high_frequency, user_frequency
from adfreq.plans.common import GUID_TEST_SQL, ad_views, valid_impressions


def overexposing_ads(log: DataFrame, threshold: int = 5) -> DataFrame:
    """(ads, users): the sorted sets of two or more ads that over-expose one user
    each, and how many users have exactly that set.

    A user is over-exposed to an ad with more than ``threshold`` views of it on one
    site.  Ads of a single user can't be in a common set and are left out, and so
    are views without an ad.
    """
    views = valid_impressions(log).where("ad_id IS NOT NULL")
    pairs = filter_high_frequency(user_frequency(views), threshold).select("ad_id", "guid").distinct()
    common = pairs.withColumn("users", F.count(F.lit(1)).over(Window.partitionBy("ad_id"))).where("users > 1")
    sets = common.groupBy("guid").agg(F.array_sort(F.collect_list("ad_id")).alias("ads")).where(F.size("ads") > 1)
    return sets.groupBy("ads").agg(F.count(F.lit(1)).alias("users"))


def _meetings(found: DataFrame, sets: DataFrame, ad: Column) -> DataFrame:
    """Each found set beside every user set that has one of the ads in ``ad``."""
    own = sets.select(F.col("ads").alias("theirs"), "users", F.explode("ads").alias("ad"))
    return found.select("ads", F.explode(ad).alias("ad")).join(own, "ad")


def joint_sets(log: DataFrame, threshold: int = 5) -> DataFrame:
    """(ads, users): every set of two or more ads that over-expose two or more
    users together and that no further ad could join without losing one of them."""
    sets = overexposing_ads(log, threshold).checkpoint()
    found = new = sets.select("ads")
    while not new.isEmpty():
        # A set shares its first common ad with another only once.
        shared = F.array_intersect("ads", "theirs")
        met = _meetings(new, sets, F.col("ads")).withColumn("shared", shared).where((F.size("shared") > 1) & (F.col("ad") == F.col("shared")[0]))
        met = met.select(F.col("shared").alias("ads")).distinct()
        new = met.join(found, "ads", "left_anti").checkpoint()
        found = found.union(new).checkpoint()
    # Whoever has all ads of a set has its first one.
    having = _meetings(found, sets, F.slice("ads", 1, 1)).where(F.size(F.array_except("ads", "theirs")) == 0)
    return having.groupBy("ads").agg(F.sum("users").alias("users")).where("users > 1")


def joint_overexposure_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of ads that over-expose the same users, with the number of these users."""
    return joint_sets(ad_views(spark, folder))


JOINT_OVEREXPOSURE_SETS_SQL = f"""
WITH RECURSIVE o AS (
  SELECT DISTINCT guid, ad_id FROM (
    SELECT guid, ad_id FROM ad_views WHERE ad_id IS NOT NULL AND {GUID_TEST_SQL} GROUP BY guid, ad_id, site_id HAVING count(*) > 5)),
t AS (SELECT guid, list_sort(list(ad_id)) AS ads FROM o GROUP BY guid HAVING count(*) > 1),
c(ads) AS (SELECT ads FROM t UNION
           SELECT list_sort(list_intersect(c.ads, t.ads)) FROM c, t WHERE len(list_intersect(c.ads, t.ads)) > 1)
SELECT c.ads, count(*) AS users FROM (SELECT DISTINCT ads FROM c) c JOIN t ON list_has_all(t.ads, c.ads)
GROUP BY c.ads HAVING count(*) > 1
"""
