"""Views of over-exposure by ad, site, advertiser, creative format, market,
viewer country, tactic, campaign flight, hour and week, plus reach, cap and
fatigue curves.

Almost all of them start from per-user counts (one row per ad, site and
GUID, or per day or week and GUID), which are far fewer than log rows; later
joins with dimension tables, rankings and windows run on those counts or on
smaller aggregates of them, never on raw log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches
from adfreq.functions.text import strict_view_time
from adfreq.operators.frequency import (
    filter_high_frequency,
    frequency_histogram,
    user_frequency,
    views_per_key,
)
from adfreq.plans.common import GUID_TEST_SQL, ad_views, valid_impressions
from adfreq.sources.tables import read_table

DEFAULT_THRESHOLD = 5


def _excess(threshold: int):
    return F.greatest(F.col("frequency") - F.lit(threshold), F.lit(0))


def per_user_counts(log: DataFrame) -> DataFrame:
    """Views per (ad, site, guid) of the valid rows: the table every summary
    here starts from.  Summaries of many kinds can share one such table."""
    return user_frequency(valid_impressions(log))


def reach_frequency(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per ad and site: views, distinct users reached, average frequency,
    users above the threshold and views beyond the threshold per user."""
    return reach_of_counts(per_user_counts(log), threshold)


def reach_of_counts(per_user: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """reach_frequency from per-user counts (ad_id, site_id, guid, frequency)."""
    return (
        per_user.groupBy("ad_id", "site_id")
        .agg(
            F.sum("frequency").alias("views"),
            F.count(F.lit(1)).alias("reach"),
            F.count(F.when(F.col("frequency") > threshold, True)).alias("over_users"),
            F.sum(_excess(threshold)).alias("excess_views"),
        )
        .select(
            "ad_id", "site_id", "views", "reach",
            (F.col("views") / F.col("reach")).cast("double").alias("avg_frequency"),
            "over_users", F.col("excess_views").cast("bigint").alias("excess_views"),
        )
    )


def reach_frequency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and site: views, reach, average frequency, over-exposed users and excess views."""
    return reach_frequency(ad_views(spark, folder))


def top_overexposed(log: DataFrame, k: int = 5, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For each ad, the ``k`` (site, user) pairs with the most views above the
    threshold, ranked by frequency, then guid, then site (nulls first).

    The rank filter lets Spark insert a partial group limit before the
    shuffle on ad_id, so a hot ad sends at most ``k`` rows per map task.
    """
    return top_of_counts(per_user_counts(log), k, threshold)


def top_of_counts(per_user: DataFrame, k: int = 5, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """top_overexposed from per-user counts."""
    kept = filter_high_frequency(per_user, threshold)
    order = Window.partitionBy("ad_id").orderBy(
        F.col("frequency").desc(), F.col("guid").asc(), F.col("site_id").asc_nulls_first()
    )
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("ad_id", F.col("rank").cast("int").alias("rank"), "site_id", "guid", "frequency")
    )


def top_overexposed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, the five (site, user) pairs with the most views above five."""
    return top_overexposed(ad_views(spark, folder))


def _dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Dense rank of ``value``, highest first, without a single-task window
    over all rows: only the distinct values are ranked (for counts that sum
    to N there are at most sqrt(2N) of them), then joined back.  Both uses
    read the same shuffle of ``df``."""
    ranks = df.select(value).distinct().select(
        value, F.dense_rank().over(Window.orderBy(F.col(value).desc())).alias(name)
    )
    return df.join(ranks, value)


def site_overexposure(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Sites ranked by how many (ad, user) pairs passed the threshold there."""
    return site_ranking_of_counts(per_user_counts(log), threshold)


def site_ranking_of_counts(per_user: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """site_overexposure from per-user counts."""
    kept = filter_high_frequency(per_user, threshold)
    per_user = kept.groupBy("site_id", "guid").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(_excess(threshold)).alias("excess")
    )
    per_site = per_user.groupBy("site_id").agg(
        F.sum("groups").alias("over_groups"),
        F.count(F.lit(1)).alias("over_users"),
        F.sum("excess").cast("bigint").alias("excess_views"),
    )
    ranked = _dense_rank_desc(per_site, "over_groups", "site_rank")
    return ranked.select(
        "site_id", "over_groups", "over_users", "excess_views",
        F.col("site_rank").cast("int").alias("site_rank"),
    )


def site_overexposure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sites ranked by (ad, user) pairs above five views, with users and excess views."""
    return site_overexposure(ad_views(spark, folder))


def advertiser_overexposure(
    log: DataFrame, ads: DataFrame, campaigns: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per advertiser (through the ad's campaign): over-exposed (ad, site,
    user) groups, the distinct users involved and their excess views.

    Groups are first reduced to (ad, user); the ad-to-advertiser map has one
    row per ad, so the join runs on reduced rows against a dimension-sized
    side that adaptive execution broadcasts when it is small.
    """
    return advertisers_of_counts(per_user_counts(log), ads, campaigns, threshold)


def advertisers_of_counts(
    per_user: DataFrame, ads: DataFrame, campaigns: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """advertiser_overexposure from per-user counts."""
    kept = filter_high_frequency(per_user, threshold)
    per_ad_user = kept.groupBy("ad_id", "guid").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(_excess(threshold)).alias("excess")
    )
    advertiser_of_ad = ads.select("ad_id", "campaign_id").join(
        campaigns.select("campaign_id", "advertiser"), "campaign_id", "left"
    ).select("ad_id", "advertiser")
    per_user = (
        per_ad_user.join(advertiser_of_ad, "ad_id", "left")
        .groupBy("advertiser", "guid")
        .agg(F.sum("groups").alias("groups"), F.sum("excess").alias("excess"))
    )
    return per_user.groupBy("advertiser").agg(
        F.sum("groups").cast("bigint").alias("over_groups"),
        F.count(F.lit(1)).alias("over_users"),
        F.sum("excess").cast("bigint").alias("excess_views"),
    )


def advertiser_overexposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser: over-exposed groups, users and excess views."""
    return advertiser_overexposure(
        ad_views(spark, folder), read_table(spark, folder, "ads"), read_table(spark, folder, "campaigns")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the summaries compute.

_USERS = f"""(SELECT ad_id, site_id, guid, count(*) AS frequency FROM ad_views
WHERE {GUID_TEST_SQL} GROUP BY ad_id, site_id, guid)"""

REACH_FREQUENCY_SUMMARY_SQL = f"""
SELECT ad_id, site_id, sum(frequency) AS views, count(*) AS reach,
       sum(frequency) / count(*) AS avg_frequency,
       count(*) FILTER (WHERE frequency > 5) AS over_users,
       coalesce(sum(frequency - 5) FILTER (WHERE frequency > 5), 0) AS excess_views
FROM {_USERS} u GROUP BY ad_id, site_id
"""

TOP_OVEREXPOSED_USERS_SQL = f"""
SELECT ad_id, CAST(rank AS INTEGER) AS rank, site_id, guid, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY frequency DESC, guid ASC,
                               site_id ASC NULLS FIRST) AS rank
  FROM {_USERS} u WHERE frequency > 5) r
WHERE rank <= 5
"""

SITE_OVEREXPOSURE_RANKING_SQL = f"""
SELECT *, CAST(dense_rank() OVER (ORDER BY over_groups DESC) AS INTEGER) AS site_rank FROM (
  SELECT site_id, count(*) AS over_groups, count(DISTINCT guid) AS over_users,
         sum(frequency - 5) AS excess_views
  FROM {_USERS} u WHERE frequency > 5 GROUP BY site_id) s
"""

ADVERTISER_OVEREXPOSURE_SUMMARY_SQL = f"""
SELECT c.advertiser, count(*) AS over_groups, count(DISTINCT u.guid) AS over_users,
       sum(u.frequency - 5) AS excess_views
FROM {_USERS} u LEFT JOIN ads a ON a.ad_id = u.ad_id
LEFT JOIN campaigns c ON c.campaign_id = a.campaign_id
WHERE u.frequency > 5 GROUP BY c.advertiser
"""


# Caps studied by the cap-impact report: views per user per ad and site.
DEFAULT_CAPS = (3, 5, 10)


def cap_impact(log: DataFrame, caps: tuple[int, ...] = DEFAULT_CAPS) -> DataFrame:
    """What a per-user frequency cap would remove, per ad, site and cap:
    users reached, users the cap would stop, views, views beyond the cap and
    their share of all views.  Each per-user row is repeated once per cap
    (a fixed, small list), then aggregated."""
    return cap_impact_of_counts(per_user_counts(log), caps)


def cap_impact_of_counts(per_user: DataFrame, caps: tuple[int, ...] = DEFAULT_CAPS) -> DataFrame:
    """cap_impact from per-user counts."""
    cap = F.explode(F.array(*[F.lit(c) for c in caps])).alias("cap")
    return (
        per_user.select("ad_id", "site_id", "frequency", cap)
        .groupBy("ad_id", "site_id", "cap")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("frequency") > F.col("cap"), True)).alias("capped_users"),
            F.sum("frequency").alias("views"),
            F.sum(F.greatest(F.col("frequency") - F.col("cap"), F.lit(0))).alias("removed_views"),
        )
        .select(
            "ad_id", "site_id", F.col("cap").cast("int").alias("cap"), "users", "capped_users", "views",
            F.col("removed_views").cast("bigint").alias("removed_views"),
            (F.col("removed_views") / F.col("views")).cast("double").alias("removed_share"),
        )
    )


def frequency_cap_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, site and cap: users and views a frequency cap would stop or remove."""
    return cap_impact(ad_views(spark, folder))


def flight_overexposure(log: DataFrame, campaigns: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per logged campaign id: views inside and outside the campaign's
    flight (start_date to end_date, open-ended when end_date is null), users
    seen in flight, users above the threshold counting only in-flight views,
    and their views beyond the threshold.  Rows whose campaign id is unknown
    or null, or whose timestamp is not a strict view time, count as outside.

    Rows are first reduced to (campaign, guid, day) counts, so the join with
    the campaign dimension runs on the reduced rows.
    """
    per_day = (
        log.select("campaign_id", "guid", F.to_date(strict_view_time(F.col("timestamp"))).alias("day"))
        .where(guid_matches("guid"))
        .groupBy("campaign_id", "guid", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    flights = campaigns.select("campaign_id", "start_date", "end_date")
    in_flight = (
        F.col("day").isNotNull() & F.col("start_date").isNotNull()
        & (F.col("day") >= F.col("start_date"))
        & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    )
    per_user = (
        per_day.join(flights, "campaign_id", "left")
        .groupBy("campaign_id", "guid")
        .agg(
            F.sum(F.when(in_flight, F.col("n")).otherwise(0)).alias("inside"),
            F.sum(F.when(in_flight, 0).otherwise(F.col("n"))).alias("outside"),
        )
    )
    return per_user.groupBy("campaign_id").agg(
        F.sum("inside").cast("bigint").alias("views_in_flight"),
        F.sum("outside").cast("bigint").alias("views_outside_flight"),
        F.count(F.when(F.col("inside") > 0, True)).alias("users_in_flight"),
        F.count(F.when(F.col("inside") > threshold, True)).alias("over_users_in_flight"),
        F.coalesce(F.sum(F.when(F.col("inside") > threshold, F.col("inside") - threshold)), F.lit(0))
        .cast("bigint").alias("excess_views_in_flight"),
    )


def campaign_flight_overexposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: views inside and outside its flight, and over-exposure in flight."""
    return flight_overexposure(ad_views(spark, folder), read_table(spark, folder, "campaigns"))


FREQUENCY_CAP_IMPACT_SQL = f"""
SELECT ad_id, site_id, CAST(cap AS INTEGER) AS cap, count(*) AS users,
       count(*) FILTER (WHERE frequency > cap) AS capped_users, sum(frequency) AS views,
       CAST(sum(greatest(frequency - cap, 0)) AS BIGINT) AS removed_views,
       sum(greatest(frequency - cap, 0)) / sum(frequency) AS removed_share
FROM {_USERS} u, (VALUES (3), (5), (10)) caps(cap)
GROUP BY ad_id, site_id, cap
"""

CAMPAIGN_FLIGHT_OVEREXPOSURE_SQL = f"""
WITH v AS (
  SELECT campaign_id, guid,
         CAST(CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                   THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS DATE) AS day
  FROM ad_views WHERE {GUID_TEST_SQL}),
u AS (
  SELECT v.campaign_id, v.guid,
         count(*) FILTER (WHERE v.day >= c.start_date AND (c.end_date IS NULL OR v.day <= c.end_date)) AS inside,
         count(*) FILTER (WHERE NOT coalesce(v.day >= c.start_date
                                AND (c.end_date IS NULL OR v.day <= c.end_date), false)) AS outside
  FROM v LEFT JOIN campaigns c ON c.campaign_id = v.campaign_id
  GROUP BY v.campaign_id, v.guid)
SELECT campaign_id, sum(inside) AS views_in_flight, sum(outside) AS views_outside_flight,
       count(*) FILTER (WHERE inside > 0) AS users_in_flight,
       count(*) FILTER (WHERE inside > 5) AS over_users_in_flight,
       coalesce(sum(inside - 5) FILTER (WHERE inside > 5), 0) AS excess_views_in_flight
FROM u GROUP BY campaign_id
"""


def fatigue_curve(log: DataFrame) -> DataFrame:
    """Per ad, counting a user's views on all sites: at each frequency some
    user stopped at, the users who stopped there, the users who reached it,
    and the share of those who went on to view the ad again.  At
    frequencies nobody stopped at, every user continued, so they are left
    out.  The running sum is a window per ad over the exact histogram, whose
    rows are the distinct frequencies of that ad (at most sqrt(2 * views))."""
    per_user = views_per_key(valid_impressions(log), ["ad_id", "guid"])
    exact = frequency_histogram(per_user, ["ad_id"], "users_stopped")
    down = (
        Window.partitionBy("ad_id").orderBy(F.col("frequency").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = F.sum("users_stopped").over(down)
    return exact.select(
        "ad_id", "frequency", "users_stopped", reached.alias("users_reached"),
        (F.lit(1.0) - F.col("users_stopped") / reached).alias("continue_share"),
    )


def ad_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: where users stop viewing and the share who view again."""
    return fatigue_curve(ad_views(spark, folder))


AD_FATIGUE_CURVE_SQL = f"""
WITH u AS (SELECT ad_id, guid, count(*) AS frequency FROM ad_views WHERE {GUID_TEST_SQL}
           GROUP BY ad_id, guid),
h AS (SELECT ad_id, frequency, count(*) AS users_stopped FROM u GROUP BY ad_id, frequency)
SELECT ad_id, frequency, users_stopped,
       sum(users_stopped) OVER (PARTITION BY ad_id ORDER BY frequency DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS users_reached,
       1.0 - users_stopped / sum(users_stopped) OVER (PARTITION BY ad_id ORDER BY frequency DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS continue_share
FROM h
"""


def reach_curve(log: DataFrame) -> DataFrame:
    """Per ad and day: users seen for the first time that day (on any site)
    and distinct users reached by the end of the day.  Each user counts once,
    on the day of their first timed view of the ad; the running sum is a
    window per ad over one row per day.  Views without a strict view time are
    left out."""
    first_day = (
        log.where(guid_matches("guid") & strict_view_time(F.col("timestamp")).isNotNull())
        .select("ad_id", "guid", F.col("timestamp").substr(1, 10).try_cast("date").alias("view_day"))
        .groupBy("ad_id", "guid").agg(F.min("view_day").alias("view_day"))
    )
    new_users = first_day.groupBy("ad_id", "view_day").agg(F.count(F.lit(1)).alias("new_users"))
    by_day = (
        Window.partitionBy("ad_id").orderBy("view_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return new_users.select(
        "ad_id", "view_day", "new_users", F.sum("new_users").over(by_day).alias("users_reached")
    )


def daily_reach_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and day: new users and distinct users reached so far."""
    return reach_curve(ad_views(spark, folder))


DAILY_REACH_CURVE_SQL = f"""
WITH f AS (
  SELECT ad_id, guid, min(CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE)) AS view_day
  FROM ad_views
  WHERE {GUID_TEST_SQL}
    AND regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ad_id, guid),
n AS (SELECT ad_id, view_day, count(*) AS new_users FROM f GROUP BY ad_id, view_day)
SELECT ad_id, view_day, new_users,
       sum(new_users) OVER (PARTITION BY ad_id ORDER BY view_day
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS users_reached
FROM n
"""


def creative_overexposure(log: DataFrame, ads: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users per creative format (the ad's type and size, from the ads
    table) and frequency above the threshold, counting (ad, site, user)
    groups as the report does; ads missing from the table fall under a null
    format.  Groups are counted per (ad, frequency) first, so the join with
    the ads dimension runs on one row per ad and frequency."""
    kept = filter_high_frequency(per_user_counts(log), threshold)
    per_ad = kept.groupBy("ad_id", "frequency").agg(F.count(F.lit(1)).alias("users"))
    formats = ads.select("ad_id", "ad_type", "size")
    return (
        per_ad.join(formats, "ad_id", "left")
        .groupBy("ad_type", "size", "frequency")
        .agg(F.sum("users").cast("bigint").alias("total_users"))
    )


def creative_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per creative format (ad type, size) and frequency above five."""
    return creative_overexposure(ad_views(spark, folder), read_table(spark, folder, "ads"))


CREATIVE_FREQUENCY_REPORT_SQL = f"""
SELECT a.ad_type, a.size, u.frequency, count(*) AS total_users
FROM {_USERS} u LEFT JOIN ads a ON a.ad_id = u.ad_id
WHERE u.frequency > 5
GROUP BY a.ad_type, a.size, u.frequency
"""


def market_overexposure(log: DataFrame, sites: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users per site country (from the sites table; null when the site is
    unknown) and frequency above the threshold, counting (ad, site, user)
    groups.  Groups are counted per (site, frequency) first, so the join with
    the sites dimension runs on one row per site and frequency."""
    kept = filter_high_frequency(per_user_counts(log), threshold)
    per_site = kept.groupBy("site_id", "frequency").agg(F.count(F.lit(1)).alias("users"))
    return (
        per_site.join(sites.select("site_id", "country"), "site_id", "left")
        .groupBy("country", "frequency")
        .agg(F.sum("users").cast("bigint").alias("total_users"))
    )


def market_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per site country and frequency above five."""
    return market_overexposure(ad_views(spark, folder), read_table(spark, folder, "sites"))


MARKET_FREQUENCY_REPORT_SQL = f"""
SELECT s.country, u.frequency, count(*) AS total_users
FROM {_USERS} u LEFT JOIN sites s ON s.site_id = u.site_id
WHERE u.frequency > 5
GROUP BY s.country, u.frequency
"""


def overexposure_by_attribute(
    log: DataFrame, column: str, name: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Users per value of a per-view log field and frequency above the
    threshold.  Each (ad, site, guid) group counts all its views and is
    placed at the value its views name most often (the logged text, exactly;
    ties go to the smallest text; null when no view names one).

    Views are counted per group and value first; the placement is a min_by
    over (-views, value) within the per-group aggregate, so no window or
    second pass is needed.
    """
    per_value = (
        log.select("ad_id", "site_id", "guid", F.col(column).alias("value")).where(guid_matches("guid"))
        .groupBy("ad_id", "site_id", "guid", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    vote = F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("value").alias("v")))
    per_user = per_value.groupBy("ad_id", "site_id", "guid").agg(
        F.sum("n").alias("frequency"),
        F.min_by(F.col("value"), vote).alias(name),
    )
    return frequency_histogram(filter_high_frequency(per_user, threshold), [name], "total_users")


def viewer_country_overexposure(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users per viewer country (the log's country field, placed by majority
    as in overexposure_by_attribute) and frequency above the threshold."""
    return overexposure_by_attribute(log, "country", "viewer_country", threshold)


def tactic_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per targeting tactic (placed by majority of the group's views) and frequency above five."""
    return overexposure_by_attribute(ad_views(spark, folder), "tactic", "tactic")


def geo_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per viewer country and frequency above five."""
    return viewer_country_overexposure(ad_views(spark, folder))


def _majority_report_sql(column: str, name: str) -> str:
    """DuckDB statement of overexposure_by_attribute for one log field."""
    return f"""
WITH c AS (SELECT ad_id, site_id, guid, "{column}" AS value, count(*) AS n FROM ad_views
           WHERE {GUID_TEST_SQL} GROUP BY ad_id, site_id, guid, value),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id, site_id, guid ORDER BY n DESC, value ASC) AS k
      FROM c WHERE value IS NOT NULL),
u AS (SELECT g.frequency, r.value AS {name}
      FROM (SELECT ad_id, site_id, guid, sum(n) AS frequency FROM c GROUP BY ad_id, site_id, guid) g
      LEFT JOIN r ON r.k = 1 AND r.ad_id IS NOT DISTINCT FROM g.ad_id
                 AND r.site_id IS NOT DISTINCT FROM g.site_id AND r.guid = g.guid)
SELECT {name}, frequency, count(*) AS total_users FROM u WHERE frequency > 5
GROUP BY {name}, frequency
"""


TACTIC_FREQUENCY_REPORT_SQL = _majority_report_sql("tactic", "tactic")

GEO_FREQUENCY_REPORT_SQL = _majority_report_sql("country", "viewer_country")


def hour_profile(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """When over-exposure happens: per class of (ad, site, guid) group
    ('over' above the threshold, 'other' at or below it) and hour of day,
    the views and their share of the class's timed views.  Groups are
    classed by all their valid views; only views with a strict view time
    have an hour.

    Views are counted per group and hour first; the group total is a window
    per group over at most 25 rows (24 hours and the untimed), so no join
    back to the log is needed.
    """
    per_hour = (
        log.select("ad_id", "site_id", "guid", F.hour(strict_view_time(F.col("timestamp"))).alias("hour"))
        .where(guid_matches("guid"))
        .groupBy("ad_id", "site_id", "guid", "hour").agg(F.count(F.lit(1)).alias("n"))
    )
    group_total = F.sum("n").over(Window.partitionBy("ad_id", "site_id", "guid"))
    classed = per_hour.select(
        F.when(group_total > threshold, F.lit("over")).otherwise(F.lit("other")).alias("exposure"),
        "hour", "n",
    ).where(F.col("hour").isNotNull())
    per_class_hour = classed.groupBy("exposure", "hour").agg(F.sum("n").alias("views"))
    class_total = F.sum("views").over(Window.partitionBy("exposure"))  # at most 24 rows per class
    return per_class_hour.select(
        "exposure", F.col("hour").cast("int").alias("hour"), F.col("views").cast("bigint").alias("views"),
        (F.col("views") / class_total).cast("double").alias("share"),
    )


def overexposure_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Views and share per hour of day, for groups above five views and the rest."""
    return hour_profile(ad_views(spark, folder))


OVEREXPOSURE_HOUR_PROFILE_SQL = f"""
WITH v AS (
  SELECT ad_id, site_id, guid,
         CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN hour(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) END AS hour
  FROM ad_views WHERE {GUID_TEST_SQL}),
g AS (SELECT ad_id, site_id, guid, count(*) AS total FROM v GROUP BY ALL),
c AS (SELECT CASE WHEN g.total > 5 THEN 'over' ELSE 'other' END AS exposure, v.hour
      FROM v JOIN g ON g.ad_id IS NOT DISTINCT FROM v.ad_id AND g.site_id IS NOT DISTINCT FROM v.site_id
                   AND g.guid = v.guid
      WHERE v.hour IS NOT NULL)
SELECT exposure, CAST(hour AS INTEGER) AS hour, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY exposure) AS share
FROM c GROUP BY exposure, hour
"""


def weekly_trend(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per week (starting Monday), ad and site with over-exposed users that
    week: users above the threshold within the week, the same count for the
    week before (0 when there were none) and the change.  Only views with a
    strict view time count.  The previous week is found by joining on the
    week start minus seven days, so a gap week counts as zero rather than
    being skipped."""
    per_user = (
        log.where(guid_matches("guid"))
        .select("ad_id", "site_id", "guid",
                F.to_date(F.date_trunc("week", strict_view_time(F.col("timestamp")))).alias("week_start"))
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start", "ad_id", "site_id", "guid").agg(F.count(F.lit(1)).alias("frequency"))
    )
    weekly = (
        filter_high_frequency(per_user, threshold)
        .groupBy("week_start", "ad_id", "site_id").agg(F.count(F.lit(1)).alias("over_users"))
    )
    previous = weekly.select(
        F.date_add("week_start", 7).alias("p_week"), F.col("ad_id").alias("p_ad"),
        F.col("site_id").alias("p_site"), F.col("over_users").alias("previous_over_users"),
    )
    cond = [
        weekly["week_start"] == previous["p_week"],
        weekly["ad_id"].eqNullSafe(previous["p_ad"]),
        weekly["site_id"].eqNullSafe(previous["p_site"]),
    ]
    before = F.coalesce(F.col("previous_over_users"), F.lit(0)).cast("bigint")
    return weekly.join(previous, cond, "left").select(
        "week_start", "ad_id", "site_id", "over_users",
        before.alias("previous_over_users"), (F.col("over_users") - before).alias("change"),
    )


def weekly_frequency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, ad and site: over-exposed users and the change from the week before."""
    return weekly_trend(ad_views(spark, folder))


WEEKLY_FREQUENCY_TREND_SQL = f"""
WITH v AS (
  SELECT ad_id, site_id, guid,
         CAST(date_trunc('week', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS DATE) AS week_start
  FROM ad_views
  WHERE {GUID_TEST_SQL}
    AND regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
u AS (SELECT week_start, ad_id, site_id, guid, count(*) AS frequency FROM v
      WHERE week_start IS NOT NULL GROUP BY ALL),
w AS (SELECT week_start, ad_id, site_id, count(*) AS over_users FROM u WHERE frequency > 5 GROUP BY ALL)
SELECT w.week_start, w.ad_id, w.site_id, w.over_users,
       coalesce(p.over_users, 0) AS previous_over_users, w.over_users - coalesce(p.over_users, 0) AS change
FROM w LEFT JOIN w p ON p.week_start = w.week_start - INTERVAL 7 DAY
  AND p.ad_id IS NOT DISTINCT FROM w.ad_id AND p.site_id IS NOT DISTINCT FROM w.site_id
"""
