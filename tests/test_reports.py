import pytest
from pyspark.sql import functions as F

from adfreq.operators.frequency import report_order, with_position
from adfreq.plans.reports import (
    ad_frequency_report,
    ad_frequency_report_sql,
    case_insensitive_report,
    cumulative_report,
    dedup_report,
    report_variant_diff,
)
from tests.helpers import guid, log_rows

# The published example: (ad, site, frequency, users).
EXAMPLE = [("Ad1", "cnn", 48, 1), ("Ad2", "wsj", 25, 5), ("Ad3", "abc", 10, 20), ("Ad1", "cnn", 6, 37)]


def example_log(spark):
    rows, n = [], 0
    for ad, site, freq, users in EXAMPLE:
        for _ in range(users):
            g = guid(n)
            n += 1
            rows += [{"guid": g, "ad_id": ad, "site_id": site, "site_url": f"https://{site}.example/"}] * freq
    return log_rows(spark, rows)


def test_published_example_both_reports(spark):
    log = example_log(spark)
    assert [tuple(r) for r in ad_frequency_report(log).collect()] == EXAMPLE
    assert [tuple(r) for r in ad_frequency_report_sql(log).collect()] == EXAMPLE
    assert ad_frequency_report(log, total_name="total_views").columns[-1] == "total_views"
    assert [tuple(r) for r in ad_frequency_report_sql(log, view="ad_usage_data").collect()] == EXAMPLE
    assert spark.table("ad_usage_data").columns == ["ad_id", "site_id", "site_url", "guid"]


def one_user(n_lines, url="u", null_urls=0, ad="A", site="S", g=None):
    g = g or guid(0)
    return [{"guid": g, "ad_id": ad, "site_id": site, "site_url": None if i < null_urls else url}
            for i in range(n_lines)]


COUNTING_CASES = {
    "at_threshold": (one_user(5), [], []),
    "over_threshold": (one_user(6), [(6, 1)], [(6, 1)]),
    "one_null_url": (one_user(6, null_urls=1), [(6, 1)], []),
    "shifted_bucket": (one_user(8, null_urls=2), [(8, 1)], [(6, 1)]),
    "empty_url_counts": (one_user(6, url=""), [(6, 1)], [(6, 1)]),
    "two_sites": (one_user(3, site="S1") + one_user(3, site="S2"), [], []),
    "two_spellings": (one_user(3, g=guid(9)) + one_user(3, g=guid(9, upper=True)), [], []),
    "null_keys": (one_user(6, ad=None, site=None), [(6, 1)], [(6, 1)]),
    "empty_and_null_ad": (one_user(6, ad="") + one_user(6, ad=None), [(6, 1), (6, 1)], [(6, 1), (6, 1)]),
    "padded_site": (one_user(3, site=" S") + one_user(3, site="S"), [], []),
    "invalid_user": (one_user(9, g="unsupported"), [], []),
    "exact_buckets": (one_user(7, g=guid(1)) + one_user(6, g=guid(2)) + one_user(6, g=guid(3)),
                      [(7, 1), (6, 2)], [(7, 1), (6, 2)]),
}


@pytest.mark.parametrize("case", sorted(COUNTING_CASES))
def test_counting_rules(spark, case):
    rows, by_rows, by_urls = COUNTING_CASES[case]
    log = log_rows(spark, rows)
    assert [(r.frequency, r.total_users) for r in ad_frequency_report(log).collect()] == by_rows
    assert [(r.frequency, r.total_users) for r in ad_frequency_report_sql(log).collect()] == by_urls


def test_order_ties_and_positions(spark):
    rows = (one_user(7, ad="B", g=guid(1)) + one_user(7, ad="A", g=guid(2))
            + one_user(7, ad=None, g=guid(3)) + one_user(9, ad="Z", g=guid(4)))
    report = ad_frequency_report(log_rows(spark, rows))
    assert [(r.ad_id, r.frequency) for r in report.collect()] == [("Z", 9), (None, 7), ("A", 7), ("B", 7)]
    positioned = with_position(report.repartition(3), report_order())
    got = [(r.position, r.ad_id) for r in positioned.orderBy("position").collect()]
    assert got == [(1, "Z"), (2, None), (3, "A"), (4, "B")]


def test_sum_of_frequency_times_users_is_kept_rows(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    report = ad_frequency_report(log, total_name="total_views")
    total = report.agg(F.sum(F.col("frequency") * F.col("total_views"))).first()[0]
    from adfreq.plans.common import valid_impressions

    kept = (valid_impressions(log).groupBy("ad_id", "site_id", "guid").count()
            .where("count > 5").agg(F.sum("count")).first()[0])
    assert total == kept


def test_variants(spark):
    rows = (one_user(8, null_urls=2, g=guid(1)) + one_user(6, g=guid(2))
            + one_user(3, g=guid(3)) + one_user(3, g=guid(3, upper=True))
            + one_user(6, g=guid(4)) + one_user(6, g=guid(4)))
    log = log_rows(spark, rows)
    diff = {(r.frequency, r.row_users, r.url_users) for r in report_variant_diff(log).collect()}
    assert diff == {(8, 1, 0), (6, 1, 2)}
    assert [(r.frequency, r.total_users) for r in case_insensitive_report(log).collect()] == [(12, 1), (8, 1), (6, 2)]
    assert [(r.frequency, r.total_users) for r in dedup_report(log).orderBy("frequency").collect()] == []
    cum = {(r.frequency, r.users_at_least) for r in cumulative_report(log).collect()}
    assert cum == {(12, 1), (8, 2), (6, 3)}


def test_reports_agree_when_no_url_is_null(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_views.parquet").where(F.col("site_url").isNotNull())
    by_rows = [tuple(r) for r in ad_frequency_report(log).collect()]
    by_urls = [tuple(r) for r in ad_frequency_report_sql(log).collect()]
    assert by_rows == by_urls
    assert report_variant_diff(log).count() == 0


def test_file_splits_do_not_change_the_report(spark, scratch, sf001):
    import os

    from adfreq.schema import LOG_FIELDS
    from adfreq.sources.ad_log import read_ad_log

    views = spark.read.parquet(f"{sf001}/ad_views.parquet").where(~F.col("guid").contains("\n"))
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LOG_FIELDS])
    reports = []
    for files in (1, 5):
        out = os.path.join(scratch, f"split{files}")
        views.select(line.alias("value")).repartition(files).write.text(out)
        reports.append([tuple(r) for r in ad_frequency_report(read_ad_log(spark, out)).collect()])
    assert reports[0] == reports[1] and len(reports[0]) > 0


def test_visits_split_at_thirty_minute_gaps(spark):
    from adfreq.plans.reports import session_report

    def at(minute, second=0, ad="A"):
        h, m = divmod(minute, 60)
        return {"guid": guid(1), "ad_id": ad, "site_id": "S", "timestamp": f"2026-02-01 {h:02d}:{m:02d}:{second:02d}"}

    # Visit 1: six views within a few minutes; a 30-minute gap starts visit 2
    # with three views; a 29:59 gap keeps visit 3 one visit of seven views.
    rows = [at(0), at(0, 30), at(1), at(2), at(3, 59), at(4)]
    rows += [at(34), at(35), at(36)]
    rows += [at(100), at(100, 1), at(101), at(130, 0), at(131), at(132), at(132, 1)]
    got = [(r.frequency, r.total_visits) for r in session_report(log_rows(spark, rows), threshold=5).collect()]
    assert sorted(got) == [(6, 1), (7, 1)]


def test_visits_match_raw_row_sessions(spark, sf001):
    from adfreq.plans.reports import SESSION_REPORT_SQL, session_report
    from tests.helpers import bag, duck_over

    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    got = session_report(log, threshold=1).collect()
    want = duck_over(sf001).execute(SESSION_REPORT_SQL.replace("frequency > 5", "frequency > 1")).fetchall()
    assert bag(got) == bag(want) and len(got) > 0


def test_viewer_country_placement(spark):
    from adfreq.plans.summaries import viewer_country_overexposure

    def rows_for(g, counts):
        return [{"guid": g, "ad_id": "A", "site_id": "S", "country": c} for c, n in counts for _ in range(n)]

    # Made-up countries: a tie goes to the smaller text; nulls never win.
    rows = rows_for(guid(1), [("US", 3), ("CA", 3)]) + rows_for(guid(2), [(None, 5), ("MX", 2)])
    rows += rows_for(guid(3), [(None, 7)]) + rows_for(guid(4), [("US", 4)])
    got = {(r.viewer_country, r.frequency): r.total_users for r in viewer_country_overexposure(log_rows(spark, rows)).collect()}
    assert got == {("CA", 6): 1, ("MX", 7): 1, (None, 7): 1}


def test_cap_impact_arithmetic(spark):
    from adfreq.plans.summaries import cap_impact

    rows = one_user(9, g=guid(1)) + one_user(4, g=guid(2)) + one_user(2, g=guid(3))
    got = {r.cap: (r.users, r.capped_users, r.views, r.removed_views, round(r.removed_share, 4))
           for r in cap_impact(log_rows(spark, rows), caps=(1, 3, 10)).collect()}
    assert got == {
        1: (3, 3, 15, 8 + 3 + 1, round(12 / 15, 4)),
        3: (3, 2, 15, 6 + 1, round(7 / 15, 4)),
        10: (3, 0, 15, 0, 0.0),
    }


def test_top_users_tie_break_and_limit(spark):
    from adfreq.plans.summaries import top_overexposed

    rows = (one_user(8, g=guid(2), site="B") + one_user(8, g=guid(1), site="B")
            + one_user(8, g=guid(1), site=None) + one_user(9, g=guid(9), site="A")
            + one_user(7, g=guid(3)) + one_user(7, g=guid(4)) + one_user(5, g=guid(5)))
    got = [(r.rank, r.guid, r.site_id, r.frequency) for r in top_overexposed(log_rows(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, guid(9), "A", 9), (2, guid(1), None, 8), (3, guid(1), "B", 8),
                   (4, guid(2), "B", 8), (5, guid(3), "S", 7)]


def test_rows_that_differ_in_any_field_stay_apart(spark):
    # The same text split otherwise, or empty in place of null.
    ends = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("1:a", "b")]
    rows = [{"guid": guid(1), "ad_id": "A", "site_id": "S", "custom_1": x, "custom_2": y} for x, y in ends]
    assert [tuple(r) for r in dedup_report(log_rows(spark, rows * 2)).collect()] == [("A", "S", 6, 1)]
