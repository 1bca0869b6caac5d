"""The physical plans keep the shape the reports are designed for."""

import re

import pytest

from adfreq.plans.audits import duplicate_rows
from adfreq.plans.reports import ad_frequency_report, dedup_report
from adfreq.plans.summaries import top_overexposed


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scan_is_pruned_and_filtered(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    text = formatted(ad_frequency_report(log))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<guid:string,ad_id:string,site_id:string>"]
    assert "IsNotNull(guid)" in text
    url_text = formatted(ad_frequency_report(log, count_column="site_url"))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", url_text) == [
        "struct<guid:string,ad_id:string,site_id:string,site_url:string>"]


def test_report_has_two_hash_exchanges_and_no_python(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    text = formatted(ad_frequency_report(log))
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 2
    assert len(re.findall(r"Arguments: rangepartitioning", text)) == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("HashAggregate") >= 4  # partial and final on each side


def test_top_users_limit_runs_before_the_shuffle(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    text = formatted(top_overexposed(log))
    physical = text.split("\n\n")[0]
    assert physical.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("report", [dedup_report, duplicate_rows])
def test_rows_are_compared_without_shuffling_all_fields(spark, sf001, report):
    text = formatted(report(spark.read.parquet(f"{sf001}/ad_views.parquet")))
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert inputs and not any("user_agent" in columns for columns in inputs)
