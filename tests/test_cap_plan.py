import random
from itertools import product

from adfreq.plans.cap_plan import AD_CAP_PLAN_SQL, ad_cap_plan, cap_plan
from tests.helpers import bag, duck_over, guid, log_rows


def test_plan_matches_a_trial_of_all_prices(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        want = duck_over(folder).execute(AD_CAP_PLAN_SQL).fetchall()
        assert want and bag(ad_cap_plan(spark, folder).collect()) == bag(want)


def test_no_other_caps_remove_as_much_and_limit_fewer(spark):
    rng = random.Random(5)
    seen = {ad: [rng.choice([3, 6, 7, 9, 14]) for _ in range(8)] for ad in ("a", "b", None)}
    views = [{"guid": guid(i), "ad_id": ad, "site_id": "s"} for ad, users in seen.items() for i, n in enumerate(users) for _ in range(n)]
    plan = cap_plan(log_rows(spark, views)).collect()
    removed, limited = sum(r.views_removed for r in plan), sum(r.groups_limited for r in plan)
    assert 2 * removed >= sum(max(n - 5, 0) for users in seen.values() for n in users)
    for caps in product(range(5, 15), repeat=3):
        over = [(n - cap) for cap, users in zip(caps, seen.values()) for n in users if n > cap]
        assert sum(over) < removed or len(over) >= limited


def test_nothing_to_cap(spark):
    assert cap_plan(log_rows(spark, [{"guid": guid(1), "ad_id": "a"}] * 5)).collect() == []
