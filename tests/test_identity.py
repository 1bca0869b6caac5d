from adfreq.plans.identity import cluster_report, identity_clusters
from adfreq.plans.reports import ad_frequency_report
from tests.helpers import guid, log_rows


def brute_force(rows):
    """Union-find over every pair of GUIDs sharing (ip, agent)."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r["guid"], r["guid"])
    by_key = {}
    for r in rows:
        if r.get("ip_address") and r.get("user_agent"):
            by_key.setdefault((r["ip_address"], r["user_agent"]), []).append(r["guid"])
    for gs in by_key.values():
        for g in gs[1:]:
            a, b = find(gs[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {g: find(g) for g in parent}


def test_chain_links_transitively(spark):
    # A chain g5-g4-g3-g2-g1 through alternating IPs and agents, one lone
    # GUID, one GUID with no agent, all made up for the test.
    rows = [
        {"guid": guid(5), "ip_address": "10.0.0.1", "user_agent": "ua-a"},
        {"guid": guid(4), "ip_address": "10.0.0.1", "user_agent": "ua-a"},
        {"guid": guid(4), "ip_address": "10.0.0.2", "user_agent": "ua-b"},
        {"guid": guid(3), "ip_address": "10.0.0.2", "user_agent": "ua-b"},
        {"guid": guid(3), "ip_address": "10.0.0.3", "user_agent": "ua-c"},
        {"guid": guid(2), "ip_address": "10.0.0.3", "user_agent": "ua-c"},
        {"guid": guid(2), "ip_address": "10.0.0.4", "user_agent": "ua-d"},
        {"guid": guid(1), "ip_address": "10.0.0.4", "user_agent": "ua-d"},
        {"guid": guid(7), "ip_address": "10.0.0.9", "user_agent": "ua-z"},
        {"guid": guid(8), "ip_address": "10.0.0.1", "user_agent": None},
        {"guid": "unsupported", "ip_address": "10.0.0.1", "user_agent": "ua-a"},
    ]
    got = {r.guid: r.cluster_id for r in identity_clusters(log_rows(spark, rows)).collect()}
    want = brute_force([r for r in rows if r["guid"] != "unsupported"])
    assert got == want
    assert got[guid(5)] == guid(1) and got[guid(7)] == guid(7) and got[guid(8)] == guid(8)


def test_cluster_report_without_links_is_the_report(spark):
    rows = [{"guid": guid(i % 3), "ad_id": "A", "site_id": "S", "ip_address": f"10.0.0.{i % 3}",
             "user_agent": "ua"} for i in range(24)]
    log = log_rows(spark, rows)
    clusters = identity_clusters(log)
    want = [(r.frequency, r.total_users) for r in ad_frequency_report(log).collect()]
    got = [(r.frequency, r.total_clusters) for r in cluster_report(log, clusters).collect()]
    assert got == want == [(8, 3)]


def test_long_chain_converges(spark):
    # A chain of 40 GUIDs, each sharing a made-up (ip, agent) with the next.
    rows = []
    for i in range(40):
        rows.append({"guid": guid(i), "ip_address": f"10.1.0.{i}", "user_agent": "ua"})
        rows.append({"guid": guid(i + 1), "ip_address": f"10.1.0.{i}", "user_agent": "ua"})
    got = {r.guid: r.cluster_id for r in identity_clusters(log_rows(spark, rows)).collect()}
    assert got == brute_force(rows)
    assert set(got.values()) == {guid(0)}
