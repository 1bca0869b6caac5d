"""The two frequency jobs: log files in, one tab-separated report file out.

    python -m adfreq.jobs.frequency_job sql INPUT OUTPUT MASTER
    python -m adfreq.jobs.frequency_job df  INPUT OUTPUT MASTER

``sql`` counts only views with a URL and appends a file per run; ``df``
counts every view and replaces the output folder.  Missing arguments print
the usage and exit with status 1; any failure exits with status 1.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from adfreq.plans.reports import ad_frequency_report, ad_frequency_report_sql
from adfreq.session import build_session
from adfreq.sinks.report_file import write_report
from adfreq.sources.ad_log import read_ad_log

USAGE = "usage: frequency_job {sql|df} <input_path> <output_path> <master>"


def run_sql_job(spark: SparkSession, input_path: str, output_path: str, line_sep: str = "\n") -> DataFrame:
    """Counts URL-bearing views per user, keeps users above five, counts users
    per ad, site and frequency, and appends the report as one file.  Returns
    the report as computed (before the writer trims values); using it reads the
    logs again."""
    report = ad_frequency_report_sql(read_ad_log(spark, input_path, line_sep))
    write_report(report, output_path, "append")
    return report


def run_df_job(spark: SparkSession, input_path: str, output_path: str, line_sep: str = "\n") -> DataFrame:
    """Counts every view per user, keeps users above five, counts users per
    ad, site and frequency (published as total_views), and replaces the
    output folder with one report file."""
    report = ad_frequency_report(read_ad_log(spark, input_path, line_sep), total_name="total_views")
    write_report(report, output_path, "overwrite")
    return report


JOBS = {"sql": run_sql_job, "df": run_df_job}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 4 or args[0] not in JOBS:
        print(USAGE, file=sys.stderr)
        return 1
    job, input_path, output_path, master = args[:4]
    try:
        spark = build_session(f"ad-frequency-{job}", master)
        JOBS[job](spark, input_path, output_path)
    except Exception as exc:  # any failure becomes a non-zero exit status
        print(f"{job} job failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
