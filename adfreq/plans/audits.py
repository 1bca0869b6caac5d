"""Data-quality audits of the ad log.

They measure what the frequency report cannot see: views without a usable
user id, re-sent lines, late lines, damaged lines and references the
dimension tables do not know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches, guid_reason, lower_hex
from adfreq.functions.text import line_kind, row_digest, strict_view_time, strip_final_cr
from adfreq.operators.impressions import invalid_guid_rows
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.schema import LOG_FIELDS
from adfreq.sources.ad_log import classify_log_lines
from adfreq.sources.tables import read_table


def invalid_guid_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad log row dropped by the GUID test, with its reason."""
    return invalid_guid_rows(ad_views(spark, folder)).select(
        "ad_id", "site_id", "guid", "timestamp", "reason"
    )


def guid_quality(log: DataFrame) -> DataFrame:
    """Rows, distinct GUID strings and share of all rows per GUID class.

    Distinct GUIDs are counted in two steps (group by class and GUID, then
    count per class) so no single task gathers a class's GUID set.
    """
    per_guid = (
        log.select(guid_reason("guid").alias("category"), "guid")
        .groupBy("category", "guid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_class = per_guid.groupBy("category").agg(
        F.sum("n").alias("rows"), F.count("guid").alias("distinct_guids")
    )
    everything = Window.partitionBy()  # at most five rows, one per class
    return per_class.select(
        "category", "rows", "distinct_guids",
        (F.col("rows") / F.sum("rows").over(everything)).cast("double").alias("share"),
    )


def guid_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct GUIDs and share of all rows per GUID quality class."""
    return guid_quality(ad_views(spark, folder))


def case_collisions(log: DataFrame) -> DataFrame:
    """GUIDs written in more than one letter-case spelling among valid rows."""
    per_spelling = (
        log.select("guid").where(guid_matches("guid"))
        .groupBy("guid").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy(lower_hex("guid").alias("guid_lower"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def guid_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """GUIDs seen in more than one letter-case spelling, with spellings and rows."""
    return case_collisions(ad_views(spark, folder))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Per (ad, site) with a repeat: rows, distinct rows and repeated rows,
    rows being equal when all 41 fields are equal (nulls equal)."""
    per_row = log.groupBy("ad_id", "site_id", row_digest(LOG_FIELDS).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("ad_id", "site_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
    )


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and site with re-sent lines: rows, distinct rows and repeated rows."""
    return duplicate_rows(ad_views(spark, folder))


def late_lines(lines: DataFrame, max_lag_seconds: int = 3600, chunk_lines: int = 1 << 16) -> DataFrame:
    """Lines stamped more than ``max_lag_seconds`` before the latest view time
    of earlier lines in the same file.

    A running maximum per file is computed in two levels so one huge file
    never lands in a single task: lines are cut into chunks of
    ``chunk_lines`` by line number, each chunk's running maximum is a window
    over that chunk, and the maximum of all earlier chunks comes from a
    window over the small table of chunk maxima.  The timed lines (a few
    narrow columns) are checkpointed so the raw text is parsed once for both
    levels.
    """
    line = strip_final_cr(F.col("line"))
    timed = (
        lines.where(line_kind(line) == "data")
        .select(
            "line_id", "file_name", "line_no",
            strict_view_time(F.get(F.split(line, "\t", -1), 2)).alias("view_time"),
        )
        .where(F.col("view_time").isNotNull())
        .withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
        .checkpoint(eager=True)
    )
    chunk_max = timed.groupBy("file_name", "chunk").agg(F.max("view_time").alias("chunk_max"))
    earlier_chunks = (
        Window.partitionBy("file_name").orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = chunk_max.select(
        "file_name", "chunk", F.max("chunk_max").over(earlier_chunks).alias("carry")
    )
    earlier_lines = (
        Window.partitionBy("file_name", "chunk").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_before = (
        timed.withColumn("within", F.max("view_time").over(earlier_lines))
        .join(carried, ["file_name", "chunk"], "left")
        .withColumn("max_before", F.greatest("within", "carry"))
    )
    lag = F.timestamp_diff("SECOND", F.col("view_time"), F.col("max_before"))
    return (
        with_before.where(F.col("max_before").isNotNull())
        .select("line_id", "file_name", "line_no", "view_time", "max_before",
                lag.cast("bigint").alias("lag_seconds"))
        .where(F.col("lag_seconds") > max_lag_seconds)
    )


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw lines stamped more than an hour before an earlier line of their file."""
    return late_lines(read_table(spark, folder, "ad_log_lines"))


def scan_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies every stored raw log line; see classify_log_lines."""
    return classify_log_lines(read_table(spark, folder, "ad_log_lines"))


def integrity_audit(log: DataFrame, ads: DataFrame, sites: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows whose ad, site or campaign the dimension tables do not know, and
    rows whose campaign differs from their ad's; one row per check, always.

    The log is scanned once: a grouping-sets aggregate reduces it to row
    counts per (ad, campaign) and per site, and that small table is
    checkpointed, so the four checks read it instead of each rescanning the
    log (the optimizer would otherwise push each anti-join below the
    aggregate).  The dimension joins then run on the reduced rows.
    """
    counts = log.groupingSets(
        [["ad_id", "campaign_id"], ["site_id"]], "ad_id", "campaign_id", "site_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")).checkpoint(eager=True)
    by_ad = counts.where(F.col("gid") == 1).select("ad_id", "campaign_id", "n")
    by_site = counts.where(F.col("gid") == 6).select("site_id", "n")

    def summary(name: str, rows: DataFrame, value: str) -> DataFrame:
        return rows.agg(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_distinct(value).alias("distinct_values"),
        )

    ad_keys = ads.select("ad_id", F.col("campaign_id").alias("ad_campaign_id"))
    unknown_ad = by_ad.where(F.col("ad_id").isNotNull()).join(ad_keys, "ad_id", "left_anti")
    unknown_site = by_site.where(F.col("site_id").isNotNull()).join(
        sites.select("site_id"), "site_id", "left_anti"
    )
    unknown_campaign = by_ad.where(F.col("campaign_id").isNotNull()).join(
        campaigns.select("campaign_id"), "campaign_id", "left_anti"
    )
    mismatch = by_ad.join(ad_keys, "ad_id").where(
        F.col("ad_campaign_id").isNotNull() & F.col("campaign_id").isNotNull()
        & (F.col("ad_campaign_id") != F.col("campaign_id"))
    )
    return (
        summary("unknown_ad", unknown_ad, "ad_id")
        .unionByName(summary("unknown_site", unknown_site, "site_id"))
        .unionByName(summary("unknown_campaign", unknown_campaign, "campaign_id"))
        .unionByName(summary("campaign_mismatch", mismatch, "ad_id"))
    )


def reference_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an unknown ad, site or campaign, or a campaign differing from the ad's."""
    return integrity_audit(
        ad_views(spark, folder),
        read_table(spark, folder, "ads"),
        read_table(spark, folder, "sites"),
        read_table(spark, folder, "campaigns"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the audits compute.

_INVALID = f"SELECT * FROM ad_views WHERE NOT coalesce({GUID_TEST_SQL}, false)"
_REASON = (
    "CASE WHEN guid IS NULL THEN 'null' WHEN guid = '' THEN 'empty' "
    "WHEN guid IN ('unsupported', '-') THEN 'placeholder' "
    f"WHEN {GUID_TEST_SQL} THEN 'valid' ELSE 'malformed' END"
)

INVALID_GUID_QUARANTINE_SQL = f"""
SELECT ad_id, site_id, guid, "timestamp", {_REASON} AS reason FROM ({_INVALID}) x
"""

GUID_QUALITY_SUMMARY_SQL = f"""
SELECT category, count(*) AS rows, count(DISTINCT guid) AS distinct_guids,
       count(*) / (SELECT count(*) FROM ad_views) AS share
FROM (SELECT {_REASON} AS category, guid FROM ad_views) c GROUP BY category
"""

GUID_CASE_COLLISIONS_SQL = f"""
SELECT translate(guid, 'ABCDEF', 'abcdef') AS guid_lower, count(DISTINCT guid) AS spellings,
       count(*) AS rows
FROM ad_views WHERE {GUID_TEST_SQL} GROUP BY guid_lower HAVING count(DISTINCT guid) >= 2
"""

_ALL_FIELDS = ", ".join(f'"{c}"' for c in LOG_FIELDS)
DUPLICATE_ROW_REPORT_SQL = f"""
SELECT ad_id, site_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT {_ALL_FIELDS}, count(*) AS n FROM ad_views GROUP BY {_ALL_FIELDS}) d
GROUP BY ad_id, site_id HAVING sum(n) > count(*)
"""

_LINE = "regexp_replace(line, '\\r$', '')"
SCAN_MALFORMED_ROWS_SQL = f"""
WITH l AS (SELECT line_id, file_name, line_no, {_LINE} AS s FROM ad_log_lines),
k AS (SELECT *, CASE WHEN s LIKE '#%' THEN 'comment'
                     WHEN regexp_full_match(s, ' *') THEN 'blank' ELSE 'data' END AS kind,
             len(string_split(s, chr(9))) AS n, split_part(s, chr(9), 1) AS first FROM l)
SELECT line_id, file_name, line_no, kind,
       CASE WHEN kind = 'data' THEN CAST(n AS INTEGER) END AS field_count,
       CASE WHEN kind <> 'data' THEN NULL
            WHEN strpos(s, '"') > 0 THEN 'quote'
            WHEN n < 41 THEN 'short' WHEN n > 41 THEN 'long'
            WHEN first <> '' AND NOT (regexp_full_match(first, '-?[0-9]+')
                 AND try_cast(first AS INTEGER) IS NOT NULL) THEN 'bad_campaign_id'
       END AS problem
FROM k
"""

LATE_LINE_AUDIT_SQL = f"""
WITH l AS (SELECT line_id, file_name, line_no, {_LINE} AS s FROM ad_log_lines),
d AS (SELECT *, split_part(s, chr(9), 3) AS ts FROM l
      WHERE NOT s LIKE '#%' AND NOT regexp_full_match(s, ' *')),
t AS (SELECT line_id, file_name, line_no,
             CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS view_time FROM d),
w AS (SELECT *, max(view_time) OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM t WHERE view_time IS NOT NULL)
SELECT line_id, file_name, line_no, view_time, max_before,
       CAST(date_diff('second', view_time, max_before) AS BIGINT) AS lag_seconds
FROM w WHERE max_before IS NOT NULL AND date_diff('second', view_time, max_before) > 3600
"""

REFERENCE_INTEGRITY_AUDIT_SQL = """
SELECT 'unknown_ad' AS check_name, count(*) AS rows, count(DISTINCT ad_id) AS distinct_values
FROM ad_views v WHERE ad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ads a WHERE a.ad_id = v.ad_id)
UNION ALL
SELECT 'unknown_site', count(*), count(DISTINCT site_id)
FROM ad_views v WHERE site_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = v.site_id)
UNION ALL
SELECT 'unknown_campaign', count(*), count(DISTINCT campaign_id)
FROM ad_views v WHERE campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = v.campaign_id)
UNION ALL
SELECT 'campaign_mismatch', count(*), count(DISTINCT v.ad_id)
FROM ad_views v JOIN ads a ON a.ad_id = v.ad_id
WHERE a.campaign_id IS NOT NULL AND v.campaign_id IS NOT NULL AND a.campaign_id <> v.campaign_id
"""
