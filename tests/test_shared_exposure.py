import random
from itertools import combinations

from adfreq.plans.shared_exposure import JOINT_OVEREXPOSURE_SETS_SQL, joint_overexposure_sets, joint_sets
from tests.helpers import duck_over, guid, log_rows


def plain_sets(users):
    """Every common set of two or more users, by trying all subsets of ads."""
    found = {}
    for size in range(2, 8):
        for ads in combinations(sorted(set().union(*users)), size):
            having = [u for u in users if set(ads) <= u]
            if len(having) > 1 and set.intersection(*having) == set(ads):
                found[ads] = len(having)
    return found


def test_sets_match_a_trial_of_all_subsets(spark):
    rng = random.Random(8)
    users = [set(rng.sample("abcdefg", rng.randrange(1, 6))) for _ in range(25)]
    views = [{"guid": guid(i), "ad_id": ad, "site_id": "s"} for i, ads in enumerate(users) for ad in ads for _ in range(6)]
    # Six views on two sites, or of no ad, over-expose nobody.
    views += [{"guid": guid(i), "ad_id": "z", "site_id": site} for i in range(9) for site in (None, "s") for _ in range(3)]
    views += [{"guid": guid(i), "ad_id": None, "site_id": "s"} for i in range(9) for _ in range(6)]
    found = {tuple(r.ads): r.users for r in joint_sets(log_rows(spark, views)).collect()}
    assert found == plain_sets(users) and len(found) > 20


def test_two_users_with_many_ads_in_common_give_one_set(spark):
    ads = [f"ad{i:02}" for i in range(40)]
    views = [{"guid": guid(n), "ad_id": ad, "site_id": "s"} for n in (1, 2) for ad in ads for _ in range(6)]
    assert [tuple(r) for r in joint_sets(log_rows(spark, views)).collect()] == [(ads, 2)]
    assert joint_sets(log_rows(spark, views[:200])).collect() == []


def test_sets_match_sql(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        want = duck_over(folder).execute(JOINT_OVEREXPOSURE_SETS_SQL).fetchall()
        found = joint_overexposure_sets(spark, folder).collect()
        assert sorted((r.ads, r.users) for r in found) == sorted((a, n) for a, n in want)
