"""A view cap for each ad that removes a set share of all excess views while it
limits as few users as possible.

Lowering an ad's cap removes more views and limits more users.  All ads follow one
price: an ad lowers its cap as long as that removes at least so many views for
each user it newly limits.  The highest price at which enough views go in total is
the plan, and no other caps remove as many views and limit fewer users.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.operators.frequency import user_frequency
from adfreq.plans.common import GUID_TEST_SQL, ad_views, valid_impressions

STEPS = "ad_id string, cap long, removed long, limited long, price double"
SLICES = 256


def _worthwhile_steps(groups: pd.DataFrame, least: int) -> pd.DataFrame:
    """The steps in which one ad lowers its cap, each cheaper than the one before,
    from the number of groups at each frequency above ``least``."""
    groups = groups.sort_values("frequency", ascending=False)
    caps = [*groups["frequency"].iloc[1:], least]
    steps, limited = [], 0
    for frequency, users, cap in zip(groups["frequency"], groups["users"], caps):
        # Down to the next frequency that occurs, the cap limits the same groups.
        limited += users
        removed, users = limited * (frequency - cap), users
        # A step that is worth more than the one before is taken together with it.
        while steps and removed * steps[-1][2] >= steps[-1][1] * users:
            _, more, others = steps.pop()
            removed, users = removed + more, users + others
        steps.append((cap, removed, users))
    ad = groups["ad_id"].iloc[0]
    return pd.DataFrame([(ad, cap, removed, users, removed / users) for cap, removed, users in steps], columns=["ad_id", "cap", "removed", "limited", "price"])


def _highest_price(steps: DataFrame, share: float) -> float | None:
    """The highest price whose steps together remove ``share`` of all views that
    any step removes.  Each pass looks at one slice of the prices only."""
    low, high, total = steps.agg(F.min("price"), F.max("price"), F.sum("removed")).first()
    above = 0
    while low is not None and low < high:
        inside = steps.where(F.col("price").between(low, high))
        slices = inside.groupBy(F.width_bucket("price", F.lit(low), F.lit(high), F.lit(SLICES)).alias("slice")).agg(
            F.min("price").alias("low"), F.max("price").alias("high"), F.sum("removed").alias("removed")
        )
        for part in sorted(slices.collect(), key=lambda row: -row["slice"]):  # at most SLICES + 1 rows
            low, high = part["low"], part["high"]
            if above + part["removed"] >= share * total:
                break
            above += part["removed"]
    return low


def cap_plan(log: DataFrame, least: int = 5, share: float = 0.5) -> DataFrame:
    """For each ad whose cap removes views: ``cap`` (``least`` or more),
    ``views_removed`` and ``groups_limited``, the (site, user) groups above it.

    All caps together remove at least ``share`` of the views beyond the
    ``least``-th of each (ad, site, user) group.  Ads of equal worth are treated
    alike, so it may be a little more.
    """
    over = user_frequency(valid_impressions(log)).where(F.col("frequency") > least)
    # One row for each frequency that occurs with an ad, however many users it has.
    counts = over.groupBy("ad_id", "frequency").agg(F.count(F.lit(1)).alias("users"))
    steps = counts.groupBy("ad_id").applyInPandas(lambda groups: _worthwhile_steps(groups, least), STEPS).checkpoint()
    price = _highest_price(steps, share)
    return steps.where(F.col("price") >= F.lit(price)).groupBy("ad_id").agg(
        F.min("cap").alias("cap"), F.sum("removed").alias("views_removed"), F.sum("limited").alias("groups_limited")
    )


def ad_cap_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Caps that remove half of all excess views and limit as few users as possible."""
    return cap_plan(ad_views(spark, folder))


# Tries every price at which some ad would change its cap, as a fraction v / u.
AD_CAP_PLAN_SQL = f"""
WITH g AS (SELECT ad_id, count(*) AS n FROM ad_views WHERE {GUID_TEST_SQL} GROUP BY ad_id, site_id, guid HAVING count(*) > 5),
caps AS (SELECT ad_id, n AS cap FROM g UNION SELECT ad_id, 5 FROM g),
k AS (SELECT c.ad_id, c.cap, coalesce(sum(g.n - c.cap), 0)::BIGINT AS removed, count(g.n) AS limited
      FROM caps c LEFT JOIN g ON g.ad_id IS NOT DISTINCT FROM c.ad_id AND g.n > c.cap GROUP BY ALL),
p AS (SELECT DISTINCT (a.removed - b.removed) // gcd(a.removed - b.removed, a.limited - b.limited) AS v,
             (a.limited - b.limited) // gcd(a.removed - b.removed, a.limited - b.limited) AS u
      FROM k a JOIN k b ON a.ad_id IS NOT DISTINCT FROM b.ad_id AND a.limited > b.limited),
best AS (SELECT p.v, p.u, k.*, row_number() OVER (PARTITION BY p.v, p.u, k.ad_id ORDER BY k.removed * p.u - k.limited * p.v DESC, k.cap) AS i FROM p, k),
price AS (SELECT v, u FROM best WHERE i = 1 GROUP BY v, u
          HAVING 2 * sum(removed) >= (SELECT sum(n - 5) FROM g) ORDER BY v / u DESC LIMIT 1)
SELECT ad_id, cap, removed AS views_removed, limited AS groups_limited FROM best JOIN price USING (v, u) WHERE i = 1 AND removed > 0
"""
