"""The high-frequency report and its variants.

The report answers: how many users saw the same ad on the same site more
than ``threshold`` times, at each frequency?  Two published forms differ in
what a view is: the DataFrame job counts every row, the SQL job counts only
rows with a page URL (``count(site_url)``).  Both are one implementation here
with ``count_column`` choosing the rule.

Plan shape: scan (4 columns pruned from 41) -> GUID filter -> partial count
-> exchange on (ad, site, guid) -> final count -> threshold -> partial count
-> exchange on (ad, site, frequency) -> final count -> range sort.  The
threshold runs before the second exchange, so only over-exposed groups
cross it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches, lower_hex
from adfreq.functions.text import row_digest, strict_view_time
from adfreq.operators.frequency import (
    filter_high_frequency,
    frequency_histogram,
    name_report_columns,
    report_order,
    sort_by_frequency,
    user_frequency,
    views_per_key,
    with_position,
)
from adfreq.operators.impressions import project_impressions
from adfreq.plans.common import GUID_TEST_SQL, ad_views, valid_impressions
from adfreq.schema import LOG_FIELDS

DEFAULT_THRESHOLD = 5


def ad_frequency_report(
    log: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    count_column: str | None = None,
    total_name: str = "total_users",
    sort: bool = True,
) -> DataFrame:
    """Users per ad, site and frequency above ``threshold``, highest first.

    ``count_column=None`` counts every view (the written requirement);
    ``count_column="site_url"`` counts only views with a URL.
    """
    report = (
        valid_impressions(log)
        .transform(user_frequency, count_column)
        .transform(filter_high_frequency, threshold)
        .transform(frequency_histogram)
        .transform(name_report_columns, total_name)
    )
    return sort_by_frequency(report) if sort else report


def report_of_counts(
    counts: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    frequency_column: str = "frequency",
    total_name: str = "total_users",
) -> DataFrame:
    """The report from stored per-user counts: ``frequency_column`` is
    "frequency" for the row-counting report or "url_frequency" for the
    URL-counting one."""
    per_user = counts.select("ad_id", "site_id", "guid", F.col(frequency_column).alias("frequency"))
    return (
        per_user.transform(filter_high_frequency, threshold)
        .transform(frequency_histogram)
        .transform(name_report_columns, total_name)
        .transform(sort_by_frequency)
    )


# The SQL job's statement: per-user counts of URL-bearing views, then users
# per frequency above the threshold.  ``{impressions}`` is bound to a
# DataFrame and ``:threshold`` to a literal, so no temp view leaks into the
# session catalog.
URL_COUNTING_REPORT_SPARK_SQL = """
WITH per_user AS (
    SELECT ad_id, site_id, guid, COUNT(site_url) AS frequency
    FROM {impressions}
    GROUP BY ad_id, site_id, guid
)
SELECT ad_id, site_id, frequency, COUNT(*) AS total_users
FROM per_user
WHERE frequency > :threshold
GROUP BY ad_id, site_id, frequency
ORDER BY frequency DESC, ad_id ASC NULLS FIRST, site_id ASC NULLS FIRST
"""


def ad_frequency_report_sql(
    log: DataFrame, threshold: int = DEFAULT_THRESHOLD, view: str | None = None
) -> DataFrame:
    """The SQL job's report: the same plan written as one SQL statement over
    the valid impressions, counting only views with a URL.

    With ``view`` (the original job used "ad_usage_data") the impressions are
    also registered as a temporary view of that name, for SQL of one's own
    over the same rows; the plan is the same either way.
    """
    spark = log.sparkSession
    impressions = valid_impressions(log)
    if view is not None:
        impressions.createOrReplaceTempView(view)
        impressions = spark.table(view)
    return spark.sql(
        URL_COUNTING_REPORT_SPARK_SQL,
        args={"threshold": threshold},
        impressions=impressions,
    )


def df_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counting every view; last column named total_views as the
    DataFrame job publishes it (it holds users)."""
    return ad_frequency_report(ad_views(spark, folder), total_name="total_views")


def sql_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counting only views with a non-null URL."""
    return ad_frequency_report_sql(ad_views(spark, folder))


def sorted_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row-counting report with each row's 1-based position in the required
    order (frequency descending, then ad_id, site_id ascending, nulls first)."""
    report = ad_frequency_report(ad_views(spark, folder), sort=False)
    positioned = with_position(report, report_order())
    return positioned.select("position", "ad_id", "site_id", "frequency", "total_users")


def all_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """ad_id, site_id, site_url, guid of every ad log row, before the GUID test."""
    return project_impressions(ad_views(spark, folder))


def valid_impressions_query(spark: SparkSession, folder: str) -> DataFrame:
    """ad_id, site_id, site_url, guid of ad log rows with a well-formed GUID."""
    return valid_impressions(ad_views(spark, folder))


def user_frequency_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every view counted per ad, site and user, no threshold."""
    return user_frequency(valid_impressions(ad_views(spark, folder)))


def user_frequency_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Views with a non-null URL counted per ad, site and user; may be 0."""
    return user_frequency(valid_impressions(ad_views(spark, folder)), "site_url")


def high_frequency_users(
    spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Users who saw one ad more than ``threshold`` times on one site."""
    return (
        valid_impressions(ad_views(spark, folder))
        .transform(user_frequency)
        .transform(filter_high_frequency, threshold)
    )


def full_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Users per ad, site and every exact frequency from 1 up."""
    return (
        valid_impressions(ad_views(spark, folder))
        .transform(user_frequency)
        .transform(frequency_histogram)
    )


def report_variant_diff(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Where the two published reports disagree: per (ad, site, frequency)
    present in either, the user counts of the row-counting report and of the
    URL-counting report (0 when absent), kept where they differ.

    Both counts come from one grouping pass: each (ad, site, guid) group
    carries its row count and its URL count, so the log is scanned and
    shuffled once.
    """
    per_user = (
        valid_impressions(log)
        .groupBy("ad_id", "site_id", "guid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("site_url").alias("urls"))
    )
    side = F.explode(F.array(
        F.struct(F.col("rows").alias("frequency"), F.lit(1).alias("row_user"), F.lit(0).alias("url_user")),
        F.struct(F.col("urls").alias("frequency"), F.lit(0).alias("row_user"), F.lit(1).alias("url_user")),
    ))
    return (
        per_user.select("ad_id", "site_id", side.alias("s"))
        .where(F.col("s.frequency") > threshold)
        .groupBy("ad_id", "site_id", F.col("s.frequency").alias("frequency"))
        .agg(F.sum("s.row_user").cast("bigint").alias("row_users"),
             F.sum("s.url_user").cast("bigint").alias("url_users"))
        .where(F.col("row_users") != F.col("url_users"))
    )


def frequency_report_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Where counting all views and counting URL views give different user counts."""
    return report_variant_diff(ad_views(spark, folder))


def cumulative_report(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For each ad, site and occurring frequency above the threshold, the users
    who saw the ad at least that often there: a running sum over the exact
    histogram from the top frequency down, partitioned by (ad, site)."""
    hist = (
        valid_impressions(log)
        .transform(user_frequency)
        .transform(filter_high_frequency, threshold)
        .transform(frequency_histogram)
    )
    down = (
        Window.partitionBy("ad_id", "site_id")
        .orderBy(F.col("frequency").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hist.select(
        "ad_id", "site_id", "frequency",
        F.sum("total_users").over(down).alias("users_at_least"),
    )


def cumulative_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, site and high frequency, the users who saw the ad at least that often."""
    return cumulative_report(ad_views(spark, folder))


def _high_frequency_histogram(
    rows: DataFrame, keys: list, report_keys: list[str], total_name: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    return (
        views_per_key(rows, keys)
        .transform(filter_high_frequency, threshold)
        .transform(frequency_histogram, report_keys, total_name)
    )


def cross_site_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per ad and frequency above five, a user's views of an ad counted
    across all sites together."""
    rows = valid_impressions(ad_views(spark, folder))
    return _high_frequency_histogram(rows, ["ad_id", "guid"], ["ad_id"], "total_users")


def campaign_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per logged campaign id and frequency above five, counting a
    user's views of any ad of the campaign on any site."""
    rows = ad_views(spark, folder).select("campaign_id", "guid").where(guid_matches("guid"))
    return _high_frequency_histogram(rows, ["campaign_id", "guid"], ["campaign_id"], "total_users")


def case_insensitive_report(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Row-counting report with GUID hex letters folded to lower case, so one
    user's spellings count together; ad and site still compare exactly."""
    rows = valid_impressions(log).withColumn("guid", lower_hex("guid"))
    return _high_frequency_histogram(
        rows, ["ad_id", "site_id", "guid"], ["ad_id", "site_id"], "total_users", threshold
    )


def case_insensitive_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report with GUID letter case folded."""
    return case_insensitive_report(ad_views(spark, folder))


def dedup_report(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Row-counting report where rows equal in all 41 fields count once.

    Rows are compared by a digest of all fields, so the shuffle carries that and
    the key in place of whole rows, some of which have several KB.
    """
    keys = ["ad_id", "site_id", "guid"]
    rows = log.where(guid_matches("guid")).select(*keys, row_digest(LOG_FIELDS).alias("digest"))
    distinct_rows = rows.dropDuplicates()
    return _high_frequency_histogram(distinct_rows.select(*keys), keys, ["ad_id", "site_id"], "total_users", threshold)


def dedup_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report with identical rows counted once."""
    return dedup_report(ad_views(spark, folder))


def daily_report(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """High-frequency report per calendar day of the view time.  Rows whose
    timestamp is not exactly 'YYYY-MM-DD HH:MM:SS' are left out; late rows
    count on their own day."""
    # The filter proves the text is a real 'YYYY-MM-DD HH:MM:SS' time, so its
    # first ten characters are the day; the time is not computed twice.
    rows = (
        log.where(guid_matches("guid") & strict_view_time(F.col("timestamp")).isNotNull())
        .select(F.col("timestamp").substr(1, 10).try_cast("date").alias("view_day"), "ad_id", "site_id", "guid")
    )
    return _high_frequency_histogram(
        rows, ["view_day", "ad_id", "site_id", "guid"], ["view_day", "ad_id", "site_id"],
        "total_users", threshold,
    )


def daily_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report per calendar day of the view."""
    return daily_report(ad_views(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of what the reports compute, over the stored tables.

_VALID = f"SELECT * FROM ad_views WHERE {GUID_TEST_SQL}"
_ORDER = "ORDER BY frequency DESC, ad_id ASC NULLS FIRST, site_id ASC NULLS FIRST"

ROW_COUNTING_REPORT_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_views
FROM (SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
      GROUP BY ad_id, site_id, guid) u
WHERE frequency > 5
GROUP BY ad_id, site_id, frequency
{_ORDER}
"""

URL_COUNTING_REPORT_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_users
FROM (SELECT ad_id, site_id, guid, count(site_url) AS frequency FROM ({_VALID}) v
      GROUP BY ad_id, site_id, guid) u
WHERE frequency > 5
GROUP BY ad_id, site_id, frequency
{_ORDER}
"""

SORTED_REPORT_SQL = f"""
SELECT row_number() OVER ({_ORDER}) AS position, ad_id, site_id, frequency, total_users
FROM (SELECT ad_id, site_id, frequency, count(*) AS total_users
      FROM (SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
            GROUP BY ad_id, site_id, guid) u
      WHERE frequency > 5
      GROUP BY ad_id, site_id, frequency) r
"""

VALID_IMPRESSIONS_SQL = f"SELECT ad_id, site_id, site_url, guid FROM ({_VALID}) v"

ALL_IMPRESSIONS_SQL = "SELECT ad_id, site_id, site_url, guid FROM ad_views"

USER_FREQUENCY_ROWS_SQL = f"""
SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v GROUP BY ad_id, site_id, guid
"""

USER_FREQUENCY_URLS_SQL = f"""
SELECT ad_id, site_id, guid, count(site_url) AS frequency FROM ({_VALID}) v
GROUP BY ad_id, site_id, guid
"""

HIGH_FREQUENCY_USERS_SQL = f"""
SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
GROUP BY ad_id, site_id, guid HAVING count(*) > 5
"""

FREQUENCY_HISTOGRAM_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_users
FROM (SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
      GROUP BY ad_id, site_id, guid) u
GROUP BY ad_id, site_id, frequency
"""

VARIANT_DIFF_SQL = f"""
WITH u AS (SELECT ad_id, site_id, guid, count(*) AS rows_n, count(site_url) AS urls_n
           FROM ({_VALID}) v GROUP BY ad_id, site_id, guid),
r AS (SELECT ad_id, site_id, rows_n AS frequency, count(*) AS n FROM u WHERE rows_n > 5
      GROUP BY ALL),
s AS (SELECT ad_id, site_id, urls_n AS frequency, count(*) AS n FROM u WHERE urls_n > 5
      GROUP BY ALL)
SELECT coalesce(r.ad_id, s.ad_id) AS ad_id, coalesce(r.site_id, s.site_id) AS site_id,
       coalesce(r.frequency, s.frequency) AS frequency,
       coalesce(r.n, 0) AS row_users, coalesce(s.n, 0) AS url_users
FROM r FULL OUTER JOIN s
  ON r.ad_id IS NOT DISTINCT FROM s.ad_id AND r.site_id IS NOT DISTINCT FROM s.site_id
 AND r.frequency = s.frequency
WHERE coalesce(r.n, 0) <> coalesce(s.n, 0)
"""

CUMULATIVE_REPORT_SQL = f"""
WITH u AS (SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
           GROUP BY ad_id, site_id, guid)
SELECT DISTINCT a.ad_id, a.site_id, a.frequency,
       (SELECT count(*) FROM u b WHERE b.ad_id IS NOT DISTINCT FROM a.ad_id
          AND b.site_id IS NOT DISTINCT FROM a.site_id AND b.frequency >= a.frequency)
         AS users_at_least
FROM u a WHERE a.frequency > 5
"""

CROSS_SITE_REPORT_SQL = f"""
SELECT ad_id, frequency, count(*) AS total_users
FROM (SELECT ad_id, guid, count(*) AS frequency FROM ({_VALID}) v GROUP BY ad_id, guid) u
WHERE frequency > 5 GROUP BY ad_id, frequency
"""

CAMPAIGN_REPORT_SQL = f"""
SELECT campaign_id, frequency, count(*) AS total_users
FROM (SELECT campaign_id, guid, count(*) AS frequency FROM ({_VALID}) v
      GROUP BY campaign_id, guid) u
WHERE frequency > 5 GROUP BY campaign_id, frequency
"""

CASE_INSENSITIVE_REPORT_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_users
FROM (SELECT ad_id, site_id, translate(guid, 'ABCDEF', 'abcdef') AS g, count(*) AS frequency
      FROM ({_VALID}) v GROUP BY ad_id, site_id, g) u
WHERE frequency > 5 GROUP BY ad_id, site_id, frequency
"""

DEDUP_REPORT_SQL = f"""
SELECT ad_id, site_id, frequency, count(*) AS total_users
FROM (SELECT ad_id, site_id, guid, count(*) AS frequency
      FROM (SELECT DISTINCT * FROM ({_VALID}) v) d GROUP BY ad_id, site_id, guid) u
WHERE frequency > 5 GROUP BY ad_id, site_id, frequency
"""

DAILY_REPORT_SQL = f"""
SELECT view_day, ad_id, site_id, frequency, count(*) AS total_users
FROM (SELECT CAST(t AS DATE) AS view_day, ad_id, site_id, guid, count(*) AS frequency
      FROM (SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM ({_VALID}) v
            WHERE regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')) w
      WHERE t IS NOT NULL
      GROUP BY view_day, ad_id, site_id, guid) u
WHERE frequency > 5 GROUP BY view_day, ad_id, site_id, frequency
"""


VISIT_GAP_SECONDS = 30 * 60


def session_report(log: DataFrame, threshold: int = DEFAULT_THRESHOLD, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Users who saw an ad more than ``threshold`` times within one visit: a
    visit is a user's run of views on one site with less than
    ``gap_seconds`` between consecutive views.  One row per (ad, site,
    frequency in the visit) with the number of such (user, visit) pairs.
    Only views with a strict view time count.

    Views are first reduced to one row per user, site and minute (first and
    last view time), so the visit window per (user, site) runs over minutes
    of activity rather than views: a client with millions of views still
    yields at most 1,440 rows a day.  No visit splits inside a minute (a gap
    there is under 60 seconds), and a gap between minutes is the next
    minute's first view minus the previous minute's last view, so visits are
    exact.
    """
    timed = (
        log.select("ad_id", "site_id", "guid", strict_view_time(F.col("timestamp")).alias("t"))
        .where(guid_matches("guid") & F.col("t").isNotNull())
        .withColumn("minute", F.date_trunc("minute", F.col("t")))
    )
    minutes = timed.groupBy("guid", "site_id", "minute").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    order = Window.partitionBy("guid", "site_id").orderBy("minute")
    gap = F.timestamp_diff("SECOND", F.lag("last_t").over(order), F.col("first_t"))
    visits = (
        minutes.withColumn("starts_visit", F.coalesce(gap >= gap_seconds, F.lit(True)).cast("int"))
        .withColumn("visit", F.sum("starts_visit").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .select("guid", "site_id", "minute", "visit")
    )
    per_minute_ad = timed.groupBy("guid", "site_id", "minute", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    per_visit = (
        per_minute_ad.join(visits, [per_minute_ad[k].eqNullSafe(visits[k]) for k in ("guid", "site_id", "minute")])
        .select(per_minute_ad["guid"], per_minute_ad["site_id"], "ad_id", "visit", "n")
        .groupBy("guid", "site_id", "visit", "ad_id").agg(F.sum("n").alias("frequency"))
    )
    return (
        per_visit.transform(filter_high_frequency, threshold)
        .transform(frequency_histogram, ["ad_id", "site_id"], "total_visits")
    )


def session_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users who saw an ad more than five times within one visit, per ad, site and frequency."""
    return session_report(ad_views(spark, folder))


SESSION_REPORT_SQL = f"""
WITH t AS (
  SELECT ad_id, site_id, guid, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t
  FROM ({_VALID}) v
  WHERE regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR date_diff('second', lag(t) OVER w, t) >= 1800
                 THEN 1 ELSE 0 END AS starts
  FROM t WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY guid, site_id ORDER BY t)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY guid, site_id ORDER BY t, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM g),
u AS (SELECT ad_id, site_id, guid, visit, count(*) AS frequency FROM s GROUP BY ALL)
SELECT ad_id, site_id, frequency, count(*) AS total_visits FROM u WHERE frequency > 5
GROUP BY ad_id, site_id, frequency
"""
