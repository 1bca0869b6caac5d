import datetime as dt
import os

from adfreq.plans.capping import block_list_changes, read_block_lists, waits_for_view, write_block_lists
from tests.helpers import bag, guid, log_rows


def day(number):
    return dt.date(2026, 2, 1) + dt.timedelta(days=number)


def views(number, times, n=1, **fields):
    stamp = (dt.datetime(2026, 2, 1) + dt.timedelta(days=number)).strftime("%Y-%m-%d %H:%M:%S")
    return [{"guid": guid(n), "timestamp": stamp, "ad_id": "a", "site_id": "s"} | fields] * times


def test_users_join_and_leave_the_block_list(spark, scratch):
    made = views(0, 3) + views(2, 3) + views(12, 6) + views(30, 1, n=2) + views(3, 6, n=3, ad_id="", site_id=None)
    made += views(3, 6, n=4, ad_id='a "b\\', site_id=" s ") + views(28, 6, n=5) + views(0, 9, timestamp="today")
    changes = block_list_changes(log_rows(spark, made))
    assert bag(changes.collect()) == bag([
        (day(2), "a", "s", guid(1), "add", 6), (day(7), "a", "s", guid(1), "remove", 3),
        (day(12), "a", "s", guid(1), "add", 6), (day(19), "a", "s", guid(1), "remove", 0),
        (day(3), "", None, guid(3), "add", 6), (day(10), "", None, guid(3), "remove", 0),
        (day(3), 'a "b\\', " s ", guid(4), "add", 6), (day(10), 'a "b\\', " s ", guid(4), "remove", 0),
        (day(28), "a", "s", guid(5), "add", 6),
    ])
    path = os.path.join(scratch, "lists")
    write_block_lists(changes, path)
    assert bag(read_block_lists(spark, path).collect()) == bag(changes.collect())
    files = [f for f in os.listdir(os.path.join(path, "list_day=2026-02-04")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, "list_day=2026-02-04", files[0])) as lines:
        assert lines.readline() == "ad_id\tsite_id\tguid\taction\tviews\n"


def test_users_still_waiting_count_until_the_log_ends(spark):
    # User 1 takes two days to the sixth view; user 2 has waited ten days so far, user 3 one.
    made = views(0, 5) + views(2, 1) + views(0, 1, n=2) + views(9, 1, n=3) + views(10, 1, n=4, ad_id="b")
    assert bag(waits_for_view(log_rows(spark, made)).collect()) == bag([("a", 2, 2, 1, 0.5)])
