"""Each query over the stored tables agrees with a DuckDB statement of what
it computes, at the 0.01 scale."""

import pytest

from adfreq.jobs import erasure
from adfreq.plans import audits, capping, identity, publishing, reports, state, summaries
from tests.helpers import bag, duck_over

PAIRS = {
    "df_frequency_report": (reports.df_frequency_report, reports.ROW_COUNTING_REPORT_SQL),
    "sql_frequency_report": (reports.sql_frequency_report, reports.URL_COUNTING_REPORT_SQL),
    "sorted_frequency_report": (reports.sorted_frequency_report, reports.SORTED_REPORT_SQL),
    "valid_impressions": (reports.valid_impressions_query, reports.VALID_IMPRESSIONS_SQL),
    "user_frequency_rows": (reports.user_frequency_rows, reports.USER_FREQUENCY_ROWS_SQL),
    "user_frequency_urls": (reports.user_frequency_urls, reports.USER_FREQUENCY_URLS_SQL),
    "high_frequency_users": (reports.high_frequency_users, reports.HIGH_FREQUENCY_USERS_SQL),
    "frequency_histogram": (reports.full_frequency_histogram, reports.FREQUENCY_HISTOGRAM_SQL),
    "variant_diff": (reports.frequency_report_variant_diff, reports.VARIANT_DIFF_SQL),
    "cumulative": (reports.cumulative_frequency_report, reports.CUMULATIVE_REPORT_SQL),
    "cross_site": (reports.cross_site_frequency_report, reports.CROSS_SITE_REPORT_SQL),
    "campaign": (reports.campaign_frequency_report, reports.CAMPAIGN_REPORT_SQL),
    "case_insensitive": (reports.case_insensitive_frequency_report, reports.CASE_INSENSITIVE_REPORT_SQL),
    "dedup": (reports.dedup_frequency_report, reports.DEDUP_REPORT_SQL),
    "daily": (reports.daily_frequency_report, reports.DAILY_REPORT_SQL),
    "quarantine": (audits.invalid_guid_quarantine, audits.INVALID_GUID_QUARANTINE_SQL),
    "guid_quality": (audits.guid_quality_summary, audits.GUID_QUALITY_SUMMARY_SQL),
    "case_collisions": (audits.guid_case_collisions, audits.GUID_CASE_COLLISIONS_SQL),
    "duplicates": (audits.duplicate_row_report, audits.DUPLICATE_ROW_REPORT_SQL),
    "late_lines": (audits.late_line_audit, audits.LATE_LINE_AUDIT_SQL),
    "malformed": (audits.scan_malformed_rows, audits.SCAN_MALFORMED_ROWS_SQL),
    "integrity": (audits.reference_integrity_audit, audits.REFERENCE_INTEGRITY_AUDIT_SQL),
    "reach": (summaries.reach_frequency_summary, summaries.REACH_FREQUENCY_SUMMARY_SQL),
    "top_users": (summaries.top_overexposed_users, summaries.TOP_OVEREXPOSED_USERS_SQL),
    "site_ranking": (summaries.site_overexposure_ranking, summaries.SITE_OVEREXPOSURE_RANKING_SQL),
    "advertisers": (summaries.advertiser_overexposure_summary, summaries.ADVERTISER_OVEREXPOSURE_SUMMARY_SQL),
    "upsert": (state.user_frequency_upsert, state.USER_FREQUENCY_UPSERT_SQL),
    "incremental": (state.incremental_frequency_report, state.INCREMENTAL_REPORT_SQL),
    "cap_impact": (summaries.frequency_cap_impact, summaries.FREQUENCY_CAP_IMPACT_SQL),
    "flights": (summaries.campaign_flight_overexposure, summaries.CAMPAIGN_FLIGHT_OVEREXPOSURE_SQL),
    "fatigue": (summaries.ad_fatigue_curve, summaries.AD_FATIGUE_CURVE_SQL),
    "reach_curve": (summaries.daily_reach_curve, summaries.DAILY_REACH_CURVE_SQL),
    "creative": (summaries.creative_frequency_report, summaries.CREATIVE_FREQUENCY_REPORT_SQL),
    "market": (summaries.market_frequency_report, summaries.MARKET_FREQUENCY_REPORT_SQL),
    "geo": (summaries.geo_frequency_report, summaries.GEO_FREQUENCY_REPORT_SQL),
    "tactic": (summaries.tactic_frequency_report, summaries.TACTIC_FREQUENCY_REPORT_SQL),
    "hour_profile": (summaries.overexposure_hour_profile, summaries.OVEREXPOSURE_HOUR_PROFILE_SQL),
    "weekly": (summaries.weekly_frequency_trend, summaries.WEEKLY_FREQUENCY_TREND_SQL),
    "erasure": (erasure.opt_out_erasure, erasure.OPT_OUT_ERASURE_SQL),
    "block_list": (capping.frequency_cap_block_list, capping.FREQUENCY_CAP_BLOCK_LIST_SQL),
    "sixth_view": (capping.time_to_sixth_view, capping.TIME_TO_SIXTH_VIEW_SQL),
    "overwrite_twice": (publishing.overwrite_report_twice, publishing.OVERWRITE_TWICE_SQL),
    "append_twice": (publishing.append_report_twice, publishing.APPEND_TWICE_SQL),
    "clusters": (identity.user_identity_clusters, identity.USER_IDENTITY_CLUSTERS_SQL),
    "cluster_report": (identity.cluster_frequency_report, identity.CLUSTER_FREQUENCY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, sf001, name):
    query, sql = PAIRS[name]
    got = query(spark, sf001).collect()
    want = duck_over(sf001).execute(sql).fetchall()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("name", ["df_frequency_report", "sql_frequency_report", "incremental"])
def test_report_order_matches_sql(spark, sf001, name):
    query, sql = PAIRS[name]
    got = [tuple(r) for r in query(spark, sf001).collect()]
    want = duck_over(sf001).execute(sql).fetchall()
    assert bag([got]) == bag([want])


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_tables(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys gives the
    same answers as the statements."""
    odd = f"{data_root}/odd"
    query, sql = PAIRS[name]
    assert bag(query(spark, odd).collect()) == bag(duck_over(odd).execute(sql).fetchall())


@pytest.mark.parametrize("name", ["daily", "late_lines", "upsert", "reach_curve", "flights"])
def test_time_queries_ignore_the_session_time_zone(spark, sf001, name):
    prior = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        query, sql = PAIRS[name]
        assert bag(query(spark, sf001).collect()) == bag(duck_over(sf001).execute(sql).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
