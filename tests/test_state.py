import datetime as dt
import os

from adfreq.plans.state import merge_exposure_counts
from adfreq.schema import EXPOSURE_STATE_SCHEMA
from tests.helpers import guid, log_rows

T = dt.datetime


def test_merge_rules(spark):
    old = spark.createDataFrame([
        ("A", "S", guid(1), 3, 2, T(2026, 1, 5), T(2026, 1, 9)),
        (None, None, guid(2), 4, 4, T(2026, 1, 1), T(2026, 1, 2)),
        ("A", "S", guid(3), 1, 0, T(2026, 1, 3), T(2026, 1, 3)),
    ], EXPOSURE_STATE_SCHEMA)
    new = log_rows(spark, [
        {"guid": guid(1), "ad_id": "A", "site_id": "S", "site_url": "u", "timestamp": "2026-02-03 10:00:00"},
        {"guid": guid(1), "ad_id": "A", "site_id": "S", "site_url": None, "timestamp": "2026-02-01T10:00:00"},
        {"guid": guid(1), "ad_id": "A", "site_id": "S", "site_url": "", "timestamp": "2026-02-30 10:00:00"},
        {"guid": guid(2), "ad_id": None, "site_id": None, "site_url": "u", "timestamp": "2026-02-02 00:00:00"},
        {"guid": guid(4), "ad_id": "B", "site_id": "S", "site_url": "u", "timestamp": "1770000000000"},
        {"guid": "unsupported", "ad_id": "A", "site_id": "S", "site_url": "u", "timestamp": "2026-02-02 00:00:00"},
    ])
    got = {(r.ad_id, r.site_id, r.guid): tuple(r)[3:] for r in merge_exposure_counts(old, new).collect()}
    assert got == {
        ("A", "S", guid(1)): (6, 4, T(2026, 1, 5), T(2026, 2, 3, 10)),
        (None, None, guid(2)): (5, 5, T(2026, 1, 1), T(2026, 2, 2)),
        ("A", "S", guid(3)): (1, 0, T(2026, 1, 3), T(2026, 1, 3)),
        ("B", "S", guid(4)): (1, 1, None, None),
    }


def test_missing_first_seen_is_filled_by_a_later_merge(spark):
    import datetime as dt

    from adfreq.schema import EXPOSURE_STATE_SCHEMA, LOG_FIELDS
    from tests.helpers import guid

    stored = spark.createDataFrame([("AD1", "s1", guid(1), 1, 1, None, None)], EXPOSURE_STATE_SCHEMA.simpleString()[7:-1].replace(":", " "))
    row = {c: None for c in LOG_FIELDS} | {
        "guid": guid(1), "ad_id": "AD1", "site_id": "s1", "timestamp": "2026-02-03 04:05:06",
    }
    log = spark.createDataFrame([tuple(row[c] for c in LOG_FIELDS)], ", ".join(f"`{c}` string" for c in LOG_FIELDS))
    assert merge_exposure_counts(stored, log).first().first_seen == dt.datetime(2026, 2, 3, 4, 5, 6)
