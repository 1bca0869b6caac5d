import glob
import os
import subprocess
import sys

import pytest

from adfreq.jobs.frequency_job import main, run_df_job, run_sql_job
from adfreq.jobs.ingest import ingest_ad_log, read_ingested
from adfreq.schema import LOG_FIELDS
from tests.helpers import guid

N = len(LOG_FIELDS)


def write_logs(folder, lines_per_file):
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(lines_per_file):
        with open(os.path.join(folder, f"ad_data.{i + 1}.log"), "w") as f:
            f.write("#Version: 1.0\n" + "\n".join(lines) + "\n")


def view(g, ad="AD1", site="s1", url="https://s1.example/"):
    return "\t".join(["7", g, "2026-02-01 00:00:00", ad, site, url] + [""] * (N - 6))


def sample_logs(folder):
    a = [view(guid(1))] * 4 + [view(guid(2), url="")] * 6 + [view("unsupported")] * 9
    b = [view(guid(1))] * 3 + ["\t".join(["7", guid(2), "t", "AD1", "s1"])] * 2
    write_logs(folder, [a, b])


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_usage_and_failures_exit_nonzero(spark, scratch, capsys):
    assert main([]) == 1
    assert "usage" in capsys.readouterr().err
    assert main(["df", "in", "out"]) == 1
    assert main(["other", "in", "out", "local[1]"]) == 1
    assert main(["df", os.path.join(scratch, "missing"), os.path.join(scratch, "out"), "local[1]"]) == 1


@pytest.mark.parametrize("command, report", [
    (["frequency_job", "df"], ""), (["frequency_job", "sql"], ""), (["report_suite"], "df_report"),
])
def test_commands_run_in_a_new_process(scratch, command, report):
    logs, out, conf = (os.path.join(scratch, x) for x in ("logs", "out", "conf"))
    sample_logs(logs)
    os.makedirs(conf)
    with open(os.path.join(conf, "spark-defaults.conf"), "w") as f:
        f.write("spark.ui.enabled false\n")
    done = subprocess.run(
        [sys.executable, "-m", f"adfreq.jobs.{command[0]}", *command[1:], logs, out, "local[2]"],
        env=os.environ | {"SPARK_CONF_DIR": conf}, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    with open(part_files(os.path.join(out, report))[0]) as f:
        assert "AD1\ts1\t7\t1" in f.read().splitlines()


def test_df_job_replaces_and_sql_job_appends(spark, scratch):
    logs, out_df, out_sql = (os.path.join(scratch, x) for x in ("logs", "df", "sql"))
    sample_logs(logs)
    assert main(["df", logs, out_df, "local[2]"]) == 0
    assert main(["df", logs, out_df, "local[2]"]) == 0
    assert len(part_files(out_df)) == 1
    with open(part_files(out_df)[0]) as f:
        assert f.read().splitlines() == ["ad_id\tsite_id\tfrequency\ttotal_views", "AD1\ts1\t8\t1", "AD1\ts1\t7\t1"]
    run_sql_job(spark, logs, out_sql)
    report = run_sql_job(spark, logs, out_sql)
    assert len(part_files(out_sql)) == 2
    # guid(2): six views with an empty (null after reading) URL and two short
    # lines without one, so only guid(1) counts; it has seven URL views.
    assert [tuple(r) for r in report.collect()] == [("AD1", "s1", 7, 1)]
    assert [tuple(r) for r in run_df_job(spark, logs, out_df).collect()] == [("AD1", "s1", 8, 1), ("AD1", "s1", 7, 1)]


def test_ingest_splits_valid_and_quarantined_rows(spark, scratch):
    logs, root = os.path.join(scratch, "logs"), os.path.join(scratch, "tables")
    sample_logs(logs)
    ingest_ad_log(spark, logs, root)
    valid, bad = read_ingested(spark, root, True), read_ingested(spark, root, False)
    assert valid.columns == LOG_FIELDS and bad.columns == LOG_FIELDS
    assert (valid.count(), bad.count()) == (15, 9)
    assert {r.guid for r in bad.collect()} == {"unsupported"}
    import datetime as dt

    # The two short lines carry "t" as their timestamp: no day, so a day
    # range leaves them out, and the range reads only that day's folder.
    feb1 = read_ingested(spark, root, True, dt.date(2026, 2, 1), dt.date(2026, 2, 1))
    assert feb1.count() == 13
    import re

    plan = feb1._sc._jvm.PythonSQLUtils.explainString(feb1._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*\(view_day#\d+ >= 2026-02-01\)", plan)
