"""Results stay exact when one key holds a large share of the rows, and the
two-level window of the late-line audit carries across chunk boundaries."""

from collections import Counter

import pytest

from adfreq.plans.audits import LATE_LINE_AUDIT_SQL, late_lines
from adfreq.plans.reports import SESSION_REPORT_SQL, ad_frequency_report, session_report
from adfreq.plans.summaries import top_overexposed
from tests.helpers import bag, duck_over, guid, log_rows


@pytest.mark.parametrize("chunk_lines", [1, 7, 100])
def test_late_lines_carry_across_chunks(spark, sf001, chunk_lines):
    lines = spark.read.parquet(f"{sf001}/ad_log_lines.parquet")
    got = late_lines(lines, chunk_lines=chunk_lines).collect()
    want = duck_over(sf001).execute(LATE_LINE_AUDIT_SQL).fetchall()
    assert bag(got) == bag(want) and len(got) > 0


def skewed_rows():
    # A made-up automated client with a third of all views, on a hot site.
    rows = []
    for i in range(3000):
        rows.append({"guid": guid(0), "ad_id": f"AD{i % 3}", "site_id": "hot",
                     "timestamp": f"2026-02-{1 + i % 28:02d} {i % 24:02d}:{i % 60:02d}:00"})
    for u in range(1, 1200):
        for j in range(5 + u % 4):
            rows.append({"guid": guid(u), "ad_id": f"AD{u % 3}", "site_id": "hot" if u % 2 else f"s{u % 7}",
                         "timestamp": f"2026-02-{1 + j:02d} 10:{j:02d}:00"})
    return rows


def test_report_exact_with_a_hot_user(spark):
    rows = skewed_rows()
    per_user = Counter((r["ad_id"], r["site_id"], r["guid"]) for r in rows)
    hist = Counter((a, s, f) for (a, s, _), f in per_user.items() if f > 5)
    want = sorted(((a, s, f, n) for (a, s, f), n in hist.items()), key=lambda t: (-t[2], t[0], t[1]))
    got = [tuple(r) for r in ad_frequency_report(log_rows(spark, rows)).collect()]
    assert got == want
    top = top_overexposed(log_rows(spark, rows)).where("rank = 1").collect()
    assert {r.guid for r in top} == {guid(0)}


def test_visits_exact_with_a_hot_user(spark, scratch):
    import duckdb

    rows = skewed_rows()
    log = log_rows(spark, rows)
    path = f"{scratch}/views.parquet"
    log.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_views AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = con.execute(SESSION_REPORT_SQL.replace("frequency > 5", "frequency > 1")).fetchall()
    assert bag(session_report(log, threshold=1).collect()) == bag(want)
