import os

from adfreq.jobs.report_suite import run_report_suite
from adfreq.plans import reports, summaries
from adfreq.sinks.report_file import read_report
from tests.helpers import bag


def test_suite_matches_the_single_reports(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    out = os.path.join(scratch, "suite")
    names = run_report_suite(spark, log, out)
    assert len(names) == 7
    df_file = read_report(spark, f"{out}/df_report", "ad_id string, site_id string, frequency bigint, total_views bigint")
    # The report file trims padded keys; compare on the exact counts.
    assert sorted(r.frequency * r.total_views for r in df_file.collect()) == sorted(
        r.frequency * r.total_views for r in reports.df_frequency_report(spark, sf001).collect())
    single = {
        "frequency_histogram": reports.full_frequency_histogram(spark, sf001),
        "reach_frequency_summary": summaries.reach_frequency_summary(spark, sf001),
        "top_overexposed_users": summaries.top_overexposed_users(spark, sf001),
        "site_overexposure_ranking": summaries.site_overexposure_ranking(spark, sf001),
        "frequency_cap_impact": summaries.frequency_cap_impact(spark, sf001),
    }
    for name, df in single.items():
        assert bag(spark.read.parquet(f"{out}/{name}").collect()) == bag(df.collect()), name
    counts = spark.read.parquet(f"{out}/user_counts")
    from adfreq.plans.reports import report_of_counts

    assert bag(report_of_counts(counts, 5, "url_frequency").collect()) == bag(
        reports.sql_frequency_report(spark, sf001).collect())


def test_suite_reads_logs_or_the_ingested_table(spark, scratch):
    from adfreq.jobs.ingest import ingest_ad_log
    from adfreq.jobs.report_suite import main
    from tests.test_jobs import sample_logs

    logs, tables = os.path.join(scratch, "logs"), os.path.join(scratch, "tables")
    sample_logs(logs)
    ingest_ad_log(spark, logs, tables)
    assert main([logs, os.path.join(scratch, "from_logs"), "local[2]"]) == 0
    assert main([tables, os.path.join(scratch, "from_table"), "local[2]", "--ingested"]) == 0
    assert main([tables, os.path.join(scratch, "x"), "local[2]", "--other"]) == 1
    a = spark.read.parquet(os.path.join(scratch, "from_logs", "user_counts")).collect()
    b = spark.read.parquet(os.path.join(scratch, "from_table", "user_counts")).collect()
    assert bag(a) == bag(b) and len(a) == 2
