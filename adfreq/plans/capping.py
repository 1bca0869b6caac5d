"""What a frequency cap needs: whom to block each day, and how long a cap lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches
from adfreq.functions.text import strict_view_time
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.schema import EXPOSURE_KEY
from adfreq.session import new_work_folder

VIEW_TIME_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END"
)

BLOCK_LIST_DDL = "ad_id string, site_id string, guid string, action string, views bigint, list_day date"

# Text that reads back as it was: quotes are doubled, blanks around values stay,
# and null is \N, which tells it from an empty value.
BLOCK_LIST_CSV = {
    "sep": "\t", "header": "true", "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def timed_views(log: DataFrame) -> DataFrame:
    """ad_id, site_id, guid and view time ``t`` of the valid views with a strict one."""
    time = strict_view_time(F.col("timestamp"))
    return log.where(guid_matches("guid")).select(*EXPOSURE_KEY, time.alias("t")).where("t IS NOT NULL")


def block_list_changes(log: DataFrame, threshold: int = 5, days: int = 7) -> DataFrame:
    """Changes to the list of (ad, site, user) keys with more than ``threshold``
    views in the last ``days`` days: list_day, the key, action ('add' or
    'remove') and the views of that day's window.

    A day's views join the count on that day and leave it ``days`` days later,
    so a key has two events for each day with views, not a row for every day.
    The list ends with the last day that has views of anyone.
    """
    daily = timed_views(log).groupBy(*EXPOSURE_KEY, F.to_date("t").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = daily.checkpoint()
    last = daily.agg(F.max("day")).scalar()
    joins = F.struct("day", F.col("n").alias("change"))
    leaves = F.struct(F.date_add("day", days).alias("day"), (-F.col("n")).alias("change"))
    # A key that never has enough views in all needs no events.
    key = Window.partitionBy(*EXPOSURE_KEY)
    often = daily.withColumn("total", F.sum("n").over(key)).where(F.col("total") > threshold)
    events = often.select(*EXPOSURE_KEY, F.inline(F.array(joins, leaves)))
    # The window's frame takes all events of a day together.
    events = events.withColumn("views", F.sum("change").over(key.orderBy("day").rangeBetween(Window.unboundedPreceding, 0)))
    events = events.select(*EXPOSURE_KEY, "day", "views").distinct()
    blocked = F.col("views") > threshold
    before = F.coalesce(F.lag(blocked).over(key.orderBy("day")), F.lit(False))
    changes = events.withColumn("blocked", blocked).withColumn("before", before).where("blocked <> before")
    return changes.where(F.col("day") <= last).select(
        F.col("day").alias("list_day"), *EXPOSURE_KEY, F.when(F.col("blocked"), "add").otherwise("remove").alias("action"), "views"
    )


def write_block_lists(changes: DataFrame, path: str) -> None:
    """One tab-separated file with a header line for each day with changes, in a
    folder ``list_day=...`` of its own under ``path``, which must not exist."""
    rows = changes.repartition("list_day").sortWithinPartitions("list_day", *EXPOSURE_KEY)
    rows.write.partitionBy("list_day").options(**BLOCK_LIST_CSV, emptyValue='""').csv(path)


def read_block_lists(spark: SparkSession, path: str) -> DataFrame:
    """The changes of all days under ``path``."""
    rows = spark.read.schema(BLOCK_LIST_DDL).options(**BLOCK_LIST_CSV, emptyValue="").csv(path)
    return rows.select("list_day", *EXPOSURE_KEY, "action", "views")


def frequency_cap_block_list(spark: SparkSession, folder: str) -> DataFrame:
    """Daily changes to the block list, as the written files hold them."""
    path = new_work_folder(spark, "block_lists")
    write_block_lists(block_list_changes(ad_views(spark, folder)), path)
    return read_block_lists(spark, path)


FREQUENCY_CAP_BLOCK_LIST_SQL = f"""
WITH v AS (SELECT ad_id, site_id, guid, CAST({VIEW_TIME_SQL} AS DATE) AS day FROM ad_views WHERE {GUID_TEST_SQL}),
d AS (SELECT ad_id, site_id, guid, day, count(*) AS n FROM v WHERE day IS NOT NULL GROUP BY ALL),
often AS (SELECT ad_id, site_id, guid FROM d GROUP BY ALL HAVING sum(n) > 5),
grid AS (SELECT o.*, CAST(c.day AS DATE) AS day
         FROM often o, (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d) c),
w AS (SELECT g.day, g.ad_id, g.site_id, g.guid, coalesce(sum(d.n), 0) AS views
      FROM grid g LEFT JOIN d ON d.ad_id IS NOT DISTINCT FROM g.ad_id AND d.site_id IS NOT DISTINCT FROM g.site_id
       AND d.guid = g.guid AND d.day BETWEEN g.day - 6 AND g.day GROUP BY ALL),
b AS (SELECT *, coalesce(lag(views > 5) OVER (PARTITION BY ad_id, site_id, guid ORDER BY day), false) AS before FROM w)
SELECT day AS list_day, ad_id, site_id, guid, CASE WHEN views > 5 THEN 'add' ELSE 'remove' END AS action, views
FROM b WHERE (views > 5) <> before
"""


def waits_for_view(log: DataFrame, view: int = 6) -> DataFrame:
    """Per ad and whole number of days after which some user reached their
    ``view``-th view on a site: ``at_risk``, the users who had not reached it
    before; ``reached``, those who did then; ``share_under``, the estimated share
    of users still under it afterwards.

    This is a product-limit survival curve: users who have not got there by the
    last view of the log count as waiting until then, instead of as never.
    """
    # Views of one second are counted before they are put in order, so very
    # active users have at most one row for each second.
    seconds = timed_views(log).groupBy(*EXPOSURE_KEY, "t").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*EXPOSURE_KEY).orderBy("t"))
    users = seconds.withColumn("up_to", up_to).groupBy(*EXPOSURE_KEY).agg(
        F.min("t").alias("first"), F.min(F.when(F.col("up_to") >= view, F.col("t"))).alias("reached"), F.max("t").alias("last")
    ).checkpoint()
    end = users.agg(F.max("last")).scalar()
    wait = F.timestamp_diff("SECOND", "first", F.coalesce("reached", end))
    waits = users.groupBy("ad_id", F.floor(wait / 86400).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("users"), F.count("reached").alias("reached")
    )
    # An ad has at most one row for each day of the log here.
    later = Window.partitionBy("ad_id").orderBy(F.desc("days"))
    steps = waits.withColumn("at_risk", F.sum("users").over(later)).where("reached > 0")
    share = F.product(1 - F.col("reached") / F.col("at_risk")).over(Window.partitionBy("ad_id").orderBy("days"))
    return steps.select("ad_id", "days", "at_risk", "reached", share.alias("share_under"))


def time_to_sixth_view(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a user's first view of an ad on a site to the sixth, users still under six included."""
    return waits_for_view(ad_views(spark, folder))


TIME_TO_SIXTH_VIEW_SQL = f"""
WITH v AS (SELECT ad_id, site_id, guid, {VIEW_TIME_SQL} AS t FROM ad_views WHERE {GUID_TEST_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id, site_id, guid ORDER BY t) AS i FROM v WHERE t IS NOT NULL),
g AS (SELECT ad_id, min(t) AS first, min(t) FILTER (i = 6) AS sixth FROM r GROUP BY ad_id, site_id, guid),
w AS (SELECT ad_id, sixth IS NOT NULL AS done,
             CAST(date_diff('second', first, coalesce(sixth, (SELECT max(t) FROM r))) // 86400 AS INT) AS days FROM g),
s AS (SELECT a.ad_id, a.days, (SELECT count(*) FROM w WHERE w.ad_id IS NOT DISTINCT FROM a.ad_id AND w.days >= a.days) AS at_risk,
             count(*) AS reached FROM w a WHERE a.done GROUP BY a.ad_id, a.days)
SELECT ad_id, days, at_risk, reached,
       product(1 - reached / at_risk) OVER (PARTITION BY ad_id ORDER BY days) AS share_under FROM s
"""
