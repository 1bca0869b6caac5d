"""Publishing the report file twice, as a scheduler retry would.

The DataFrame job overwrites its folder: publishing twice leaves the report
once.  The SQL job appends: publishing twice leaves one file per run, each
with its own header, and counts are not merged.  These functions publish
twice into a fresh folder under the checkpoint root and return what the
folder then holds, read back as text with each file's header skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfreq.plans.common import GUID_TEST_SQL
from adfreq.plans.reports import df_frequency_report, sql_frequency_report
from adfreq.session import new_work_folder
from adfreq.sinks.report_file import read_report, write_report

ROW_REPORT_DDL = "ad_id string, site_id string, frequency bigint, total_views bigint"
URL_REPORT_DDL = "ad_id string, site_id string, frequency bigint, total_users bigint"


def republish(spark: SparkSession, report: DataFrame, mode: str, ddl: str, runs: int = 2) -> DataFrame:
    """Writes ``report`` ``runs`` times in ``mode`` to a fresh folder and
    reads the folder back."""
    out = new_work_folder(spark, f"published_{mode}")
    for _ in range(runs):
        write_report(report, out, mode)
    return read_report(spark, out, ddl)


def overwrite_report_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report published twice with overwrite: once in the folder."""
    return republish(spark, df_frequency_report(spark, folder), "overwrite", ROW_REPORT_DDL)


def append_report_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The URL-counting report published twice with append: twice in the folder."""
    return republish(spark, sql_frequency_report(spark, folder), "append", URL_REPORT_DDL)


# DuckDB statements of what the folders hold: the reports as the writer
# prints them (spaces around values trimmed), once or twice.
_VALID = f"SELECT * FROM ad_views WHERE {GUID_TEST_SQL}"

OVERWRITE_TWICE_SQL = f"""
SELECT trim(ad_id) AS ad_id, trim(site_id) AS site_id, frequency, count(*) AS total_views
FROM (SELECT ad_id, site_id, guid, count(*) AS frequency FROM ({_VALID}) v
      GROUP BY ad_id, site_id, guid) u
WHERE frequency > 5 GROUP BY u.ad_id, u.site_id, frequency
"""

APPEND_TWICE_SQL = f"""
SELECT r.* FROM (
  SELECT trim(ad_id) AS ad_id, trim(site_id) AS site_id, frequency, count(*) AS total_users
  FROM (SELECT ad_id, site_id, guid, count(site_url) AS frequency FROM ({_VALID}) v
        GROUP BY ad_id, site_id, guid) u
  WHERE frequency > 5 GROUP BY u.ad_id, u.site_id, frequency) r,
  (SELECT 1 UNION ALL SELECT 2) runs(k)
"""
