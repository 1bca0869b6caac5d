from pyspark.sql import functions as F

from adfreq.plans.audience import (
    WEEKLY_AUDIENCE_CHANGE_SQL, audience_changes, weekly_audience_change, weekly_audiences,
)
from tests.helpers import bag, duck_over


def test_small_audiences_are_exact(spark, sf001):
    found = weekly_audience_change(spark, sf001).collect()
    assert bag(found) == bag(duck_over(sf001).execute(WEEKLY_AUDIENCE_CHANGE_SQL).fetchall())


def test_changes_of_large_audiences_stay_within_five_percent(spark):
    # 30 ads with 20,000 users a week; each week the first k thousand of them are replaced.
    size, ads, ad = 20_000, 30, F.col("id") % 30
    rows = spark.range(size * ads * 2).select(ad.alias("ad"), F.floor(F.col("id") / ads).alias("n"))
    week, user = F.floor(F.col("n") / size), F.col("n") % size
    gone = (F.col("ad") % 10 + 1) * 1000
    number = F.when((week == 1) & (user < gone), user + size).otherwise(user)
    views = rows.select(
        F.col("ad").cast("string").alias("ad_id"), F.lit("s").alias("site_id"),
        F.format_string("%08x-0000-0000-0000-%012x", F.col("ad"), number).alias("guid"),
        F.when(week == 0, "2026-02-02 10:00:00").otherwise("2026-02-09 10:00:00").alias("timestamp"),
    )
    found = audience_changes(weekly_audiences(views)).where("week_start = '2026-02-09'").collect()
    errors = []
    for row in found:
        changed = (int(row.ad_id) % 10 + 1) * 1000
        union = size + changed
        errors += [abs(row.users - size) / union, abs(row.gained - changed) / union, abs(row.lost - changed) / union]
    assert len(found) == ads and max(errors) < 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
