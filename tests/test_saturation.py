import math

import pytest

from adfreq.plans import saturation
from tests.helpers import bag, duck_over, guid, log_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (saturation.exclusive_site_reach, saturation.EXCLUSIVE_SITE_REACH_SQL),
    (saturation.repeat_view_interval, saturation.REPEAT_VIEW_INTERVAL_SQL),
])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    folder = f"{data_root}/{folder}"
    assert bag(query(spark, folder).collect()) == bag(duck_over(folder).execute(sql).fetchall())


def test_intervals_of_resent_and_untimed_views(spark):
    times = ["2026-02-01 00:00:00"] * 3 + ["2026-02-01 00:00:10", None, "no time"]
    rows = [{"guid": guid(1), "ad_id": None, "site_id": "S", "timestamp": t} for t in times]
    rows += [{"guid": guid(2), "ad_id": None, "site_id": "S", "timestamp": "2026-02-01 00:00:00"}]
    assert saturation.view_intervals(log_rows(spark, rows)).collect() == [(None, "S", True, 3, 0, 10)]


def test_forecast_solves_the_model(spark):
    """The forecast at growth 1 is the reach itself; at growth 2 it lies between once and twice that."""
    rows = [{"guid": guid(i), "ad_id": "A"} for i in range(40) for _ in range(1 + i % 7)]
    rows += [{"guid": guid(i), "ad_id": "once"} for i in range(100)]
    rows += [{"guid": guid(i), "ad_id": None} for i in range(10) for _ in range(3)] + [{"guid": "none", "ad_id": "B"}]
    log = log_rows(spark, rows)
    same = {r.ad_id: r for r in saturation.forecast_reach(log, 1.0).collect()}
    twice = {r.ad_id: r for r in saturation.forecast_reach(log).collect()}
    assert set(twice) == {"A", "once", None}
    assert twice["once"].forecast_reach is None
    for ad in ("A", None):
        assert math.isclose(same[ad].forecast_reach, same[ad].reach, rel_tol=1e-9)
        assert twice[ad].reach < twice[ad].forecast_reach < 2 * twice[ad].reach
