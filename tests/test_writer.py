import glob
import os

from adfreq.sinks.report_file import read_report, write_report

DDL = "ad_id string, site_id string, frequency bigint, total_users bigint"


def parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def report(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_overwrite_and_append(spark, scratch):
    df = report(spark, [("a", "s", 7, 1), ("b", "s", 6, 2)])
    out = os.path.join(scratch, "over")
    write_report(df, out, "overwrite")
    write_report(df, out, "overwrite")
    assert len(parts(out)) == 1
    with open(parts(out)[0]) as f:
        assert f.read().splitlines() == ["ad_id\tsite_id\tfrequency\ttotal_users", "a\ts\t7\t1", "b\ts\t6\t2"]
    out = os.path.join(scratch, "app")
    write_report(df, out, "append")
    write_report(df, out, "append")
    assert len(parts(out)) == 2
    assert read_report(spark, out, DDL).count() == 4


def test_empty_nulls_and_trimming(spark, scratch):
    out = os.path.join(scratch, "empty")
    write_report(report(spark, []), out, "overwrite")
    with open(parts(out)[0]) as f:
        assert f.read().splitlines() == ["ad_id\tsite_id\tfrequency\ttotal_users"]
    out = os.path.join(scratch, "odd")
    write_report(report(spark, [(None, " padded ", 6, 1)]), out, "overwrite")
    back = read_report(spark, out, DDL).collect()
    assert [tuple(r) for r in back] == [(None, "padded", 6, 1)]


def test_sorted_partitions_stay_in_order(spark, scratch):
    prior = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(f"a{i:03d}", "s", 100 - i, 1) for i in range(60)]
        df = report(spark, rows).repartition(7).orderBy("frequency", ascending=False)
        out = os.path.join(scratch, "sorted")
        write_report(df, out, "overwrite")
        with open(parts(out)[0]) as f:
            freqs = [int(x.split("\t")[2]) for x in f.read().splitlines()[1:]]
        assert freqs == sorted(freqs, reverse=True) and len(freqs) == 60
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", prior)


def test_mode_is_required(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        write_report(report(spark, []), os.path.join(scratch, "x"), "ignore")
