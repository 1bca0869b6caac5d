"""Many reports from one pass over the log.

    python -m adfreq.jobs.report_suite <input_folder> <output_folder> <master> [--ingested]

``--ingested`` reads the input as the impressions table written by
adfreq.jobs.ingest (Parquet, columns pruned on read) instead of log files.

Every per-user report starts with the same aggregate: views per ad, site and
GUID.  Over a large log that aggregate is the expensive part (one full scan
and the widest shuffle); everything after it reads a table that is orders of
magnitude smaller.  The suite computes it once, with both view counts (all
rows and rows with a URL), stores it as ``user_counts``, and derives each
report from the stored table:

    user_counts/                 per (ad, site, guid): frequency, url_frequency
    df_report/, sql_report/      the two published reports, one TSV file each
    frequency_histogram/ ...     the per-user summaries, as Parquet

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from adfreq.jobs.ingest import read_ingested
from adfreq.operators.frequency import frequency_histogram, user_counts
from adfreq.plans.common import valid_impressions
from adfreq.plans.reports import report_of_counts
from adfreq.plans.summaries import (
    cap_impact_of_counts,
    reach_of_counts,
    site_ranking_of_counts,
    top_of_counts,
)
from adfreq.schema import EXPOSURE_KEY
from adfreq.session import build_session
from adfreq.sinks.report_file import write_report
from adfreq.sources.ad_log import read_ad_log

USAGE = "usage: report_suite <input_path> <output_path> <master> [--ingested]"
REPORT_FILES = ("df_report", "sql_report")


def suite_of_counts(counts: DataFrame, threshold: int = 5) -> dict[str, DataFrame]:
    """Every suite report as a lazy DataFrame over stored per-user counts."""
    per_user = counts.select(*EXPOSURE_KEY, "frequency")
    return {
        "df_report": report_of_counts(counts, threshold, "frequency", "total_views"),
        "sql_report": report_of_counts(counts, threshold, "url_frequency", "total_users"),
        "frequency_histogram": frequency_histogram(per_user),
        "reach_frequency_summary": reach_of_counts(per_user, threshold),
        "top_overexposed_users": top_of_counts(per_user, 5, threshold),
        "site_overexposure_ranking": site_ranking_of_counts(per_user, threshold),
        "frequency_cap_impact": cap_impact_of_counts(per_user),
    }


def run_report_suite(spark: SparkSession, log: DataFrame, output_path: str, threshold: int = 5) -> list[str]:
    """Writes the per-user counts once and every report from them under
    ``output_path``; returns the report names written."""
    root = output_path.rstrip("/")
    # Sorting each file by ad and site (a local sort, no shuffle) gives the
    # Parquet row groups tight min/max statistics, so readers filtering on an
    # ad or site skip most of the table.
    (
        user_counts(valid_impressions(log))
        .sortWithinPartitions("ad_id", "site_id")
        .write.mode("errorifexists").parquet(f"{root}/user_counts")
    )
    counts = spark.read.parquet(f"{root}/user_counts")
    reports = suite_of_counts(counts, threshold)
    for name, report in reports.items():
        if name in REPORT_FILES:
            write_report(report, f"{root}/{name}", "overwrite")
        else:
            report.write.mode("errorifexists").parquet(f"{root}/{name}")
    return list(reports)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 3:
        print(USAGE, file=sys.stderr)
        return 1
    input_path, output_path, master = args[:3]
    ingested = args[3:] == ["--ingested"]
    if args[3:] and not ingested:
        print(USAGE, file=sys.stderr)
        return 1
    try:
        spark = build_session("ad-frequency-suite", master)
        log = read_ingested(spark, input_path) if ingested else read_ad_log(spark, input_path)
        run_report_suite(spark, log, output_path)
    except Exception as exc:  # any failure becomes a non-zero exit status
        print(f"report suite failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
