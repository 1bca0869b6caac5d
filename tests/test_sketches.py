import math
from collections import Counter, defaultdict

from adfreq.plans.approx import (
    approx_frequency_percentiles,
    approx_heavy_users,
    approx_reach_per_ad_site,
    sampled_report,
)
from adfreq.plans.common import GUID_TEST_SQL
from tests.helpers import duck_over


def exact_groups(sf):
    con = duck_over(sf)
    return con.execute(
        f"SELECT ad_id, site_id, site_url, guid FROM ad_views WHERE {GUID_TEST_SQL}"
    ).fetchall()


def test_reach_within_bounds(spark, sf001):
    reach = defaultdict(set)
    for ad, site, _, g in exact_groups(sf001):
        reach[(ad, site)].add(g)
    got = {(r.ad_id, r.site_id): r.approx_reach for r in approx_reach_per_ad_site(spark, sf001).collect()}
    assert set(got) == set(reach)
    errs = [abs(got[k] - len(v)) for k, v in reach.items()]
    close = sum(e <= max(2, 0.05 * len(reach[k])) for e, k in zip(errs, reach))
    assert close >= 0.95 * len(reach)
    assert all(e <= max(2, 0.15 * len(reach[k])) for e, k in zip(errs, reach))


def test_percentiles_land_in_rank_window(spark, sf001):
    per_user = Counter((ad, site, g) for ad, site, _, g in exact_groups(sf001))
    freqs = defaultdict(list)
    for (ad, site, _), f in per_user.items():
        freqs[(ad, site)].append(f)
    for r in approx_frequency_percentiles(spark, sf001).collect():
        fs = sorted(freqs[(r.ad_id, r.site_id)])
        n = len(fs)
        assert r.users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.ceil(q * n) - 0.01 * n - 1, math.ceil(q * n) + 0.01 * n + 1
            ranks = [i + 1 for i, x in enumerate(fs) if x == v]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_heavy_users_bounds(spark, sf001):
    rows = exact_groups(sf001)
    per_site = Counter(site for _, site, _, _ in rows)
    per_user = Counter((site, g) for _, site, _, g in rows)
    got = {(r.site_id, r.guid): r.est_views for r in approx_heavy_users(spark, sf001).collect()}
    for (site, g), n in per_user.items():
        share = n / per_site[site]
        if share >= 0.01:
            assert (site, g) in got
        if share < 0.005:
            assert (site, g) not in got
    for (site, g), est in got.items():
        assert abs(est - per_user[(site, g)]) <= 0.005 * per_site[site]


def test_sampled_report_with_everyone_sampled_is_exact(spark, sf001):
    from adfreq.plans.reports import ad_frequency_report

    log = spark.read.parquet(f"{sf001}/ad_views.parquet")
    full = {(r.ad_id, r.site_id, r.frequency): r.total_users for r in ad_frequency_report(log).collect()}
    got = {(r.ad_id, r.site_id, r.frequency): r.est_users for r in sampled_report(log, fraction=1.0).collect()}
    assert got == full
    tenth = sampled_report(log, fraction=0.1).collect()
    assert sum(r.sampled_users for r in tenth) < sum(full.values())
