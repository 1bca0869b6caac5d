import datetime as dt
import os

import pytest

from adfreq.plans.reports import daily_report
from adfreq.streaming.daily import DailyFrequencyStream, stream_daily_frequency
from adfreq.streaming.exposure import ExposureStateStream, stream_exposure_state
from tests.helpers import bag, guid, log_rows


def land(spark, folder, rows):
    """Lands one Parquet file of log rows in the watched folder."""
    log_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def views(n, g, ad="A", site="S", day=1, hour=0):
    return [{"guid": g, "ad_id": ad, "site_id": site, "site_url": "u",
             "timestamp": f"2026-02-{day:02d} {hour:02d}:00:00"}] * n


@pytest.mark.parametrize("processor, stream", [
    (ExposureStateStream, stream_exposure_state), (DailyFrequencyStream, stream_daily_frequency),
])
def test_batches_have_only_the_columns_they_use(spark, scratch, monkeypatch, processor, stream):
    src, seen, process = os.path.join(scratch, "in"), [], processor.__call__

    def note(self, batch, batch_id):
        seen.append(set(batch.columns))
        process(self, batch, batch_id)

    monkeypatch.setattr(processor, "__call__", note)
    land(spark, src, views(6, guid(1)))
    stream(spark, src, os.path.join(scratch, "out"))
    assert len(seen) == 1 and seen[0] <= {"ad_id", "site_id", "guid", "site_url", "timestamp"}


def test_daily_stream_keeps_late_views_within_bound(spark, scratch):
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    batches = [views(6, guid(1), day=1), views(6, guid(2), day=6),
               views(3, guid(1), day=1, hour=5) + views(7, guid(3), day=9)]
    for b in batches:
        land(spark, src, b)
    got = stream_daily_frequency(spark, src, root, lateness=dt.timedelta(days=4))
    # guid(1)'s day-1 views in the last batch are more than four days behind
    # day 6, so they may be ignored; day 1 closed with 6 views.
    assert bag(got.collect()) == bag([(dt.date(2026, 2, 1), "A", "S", 6, 1),
                                     (dt.date(2026, 2, 6), "A", "S", 6, 1),
                                     (dt.date(2026, 2, 9), "A", "S", 7, 1)])
    within = [r for b in batches[:2] for r in b] + batches[2][3:]
    assert bag(got.collect()) == bag(daily_report(log_rows(spark, within)).collect())


def test_state_fold_does_not_depend_on_view_order(spark, scratch):
    from adfreq.plans.state import merge_exposure_counts
    from adfreq.schema import EXPOSURE_STATE_SCHEMA

    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    stored = spark.createDataFrame(
        [("A", "S", guid(1), 2, 2, dt.datetime(2026, 1, 20), dt.datetime(2026, 1, 21))], EXPOSURE_STATE_SCHEMA)
    late_first = views(1, guid(1), day=9) + views(1, guid(2), day=9)
    early_second = views(1, guid(1), day=2) + views(1, guid(2), day=2)
    land(spark, src, late_first)
    land(spark, src, early_second)
    folded = stream_exposure_state(spark, src, root, initial_state=stored).latest_state()
    whole = merge_exposure_counts(stored, log_rows(spark, late_first + early_second))
    assert bag(folded.collect()) == bag(whole.collect())
    got = {r.guid: r.first_seen for r in folded.collect()}
    assert got == {guid(1): dt.datetime(2026, 1, 20), guid(2): dt.datetime(2026, 2, 2)}


def test_daily_stream_resumes_after_stop(spark, scratch):
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    batches = [views(4, guid(1), day=1) + views(6, guid(2), day=2), views(3, guid(1), day=1, hour=2),
               views(7, guid(3), day=3)]
    land(spark, src, batches[0])
    land(spark, src, batches[1])
    stream_daily_frequency(spark, src, root)
    land(spark, src, batches[2])
    got = stream_daily_frequency(spark, src, root)
    everything = log_rows(spark, [r for b in batches for r in b])
    assert bag(got.collect()) == bag(daily_report(everything).collect())
    assert sorted((r.view_day.day, r.frequency) for r in got.collect()) == [(1, 7), (2, 6), (3, 7)]


def test_ingest_reads_old_files_and_takes_each_name_once(spark, scratch):
    import os
    import time

    from adfreq.jobs.ingest import read_ingested
    from adfreq.schema import LOG_FIELDS
    from adfreq.streaming.ingest import start_log_ingest
    from tests.helpers import guid

    logs, root, day = os.path.join(scratch, "logs"), os.path.join(scratch, "table"), 86400
    os.makedirs(logs)

    def land(name, age):
        path = os.path.join(logs, name)
        with open(path, "w") as f:
            f.write("\t".join(["7", guid(1), "2026-02-01 00:00:00", "AD1", "s1"] + [""] * (len(LOG_FIELDS) - 5)) + "\n")
        os.utime(path, (time.time() - age * day,) * 2)
        start_log_ingest(spark, logs, root).awaitTermination()
        return read_ingested(spark, root, True).count()

    assert [land("a.log", 20), land("b.log", 5), land("c.log", 30), land("a.log", 1)] == [1, 2, 3, 3]


def test_ingest_takes_many_landed_files_in_one_batch(spark, scratch):
    from adfreq.jobs.ingest import read_ingested
    from adfreq.schema import LOG_FIELDS
    from adfreq.streaming.ingest import start_log_ingest

    logs, root = os.path.join(scratch, "logs"), os.path.join(scratch, "table")
    os.makedirs(logs)
    for n in range(12):
        with open(os.path.join(logs, f"ad_data.{n}.log"), "w") as f:
            f.write("\t".join(["7", guid(n), "2026-02-01 00:00:00", "AD1", "s1"] + [""] * (len(LOG_FIELDS) - 5)) + "\n")
    start_log_ingest(spark, logs, root).awaitTermination()
    batches = [name for name in os.listdir(f"{root}_checkpoint/commits") if name.isdigit()]
    assert len(batches) == 1
    assert sorted(r.guid for r in read_ingested(spark, root, True).collect()) == sorted(guid(n) for n in range(12))


def test_daily_stream_reads_each_batch_once(spark, scratch):
    from adfreq.streaming.daily import DailyFrequencyStream

    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    stream = DailyFrequencyStream(spark, os.path.join(scratch, "out"), dt.timedelta(hours=1))
    for batch_id, rows in enumerate([views(6, guid(1), day=3), views(7, guid(2), day=3) + views(2, guid(1), day=1)]):
        batch = log_rows(spark, rows)
        stream(batch.mapInPandas(counted, batch.schema), batch_id)
    assert read.value == 15
    assert bag(stream.report().collect()) == bag([(dt.date(2026, 2, 3), "A", "S", 6, 1), (dt.date(2026, 2, 3), "A", "S", 7, 1)])
    assert [tuple(r) for r in stream.dropped_views().collect()] == [(dt.date(2026, 2, 1), 2)]


def changed_keys(spark, users, frequency=6):
    return spark.createDataFrame([("A", "S", guid(n), frequency) for n in users],
                                 "ad_id string, site_id string, guid string, frequency bigint")
