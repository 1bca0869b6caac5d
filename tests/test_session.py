import pytest

from adfreq.session import SCALE_CONF, build_session, checkpoint_root, new_work_folder


def test_active_session_is_reused_untouched(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("other", "local[1]") is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_folder(spark, "x"), new_work_folder(spark, "x")
    assert a.startswith(root + "/adfreq/x-") and a != b


def test_scale_settings_keep_adaptive_execution_on():
    assert SCALE_CONF["spark.sql.adaptive.enabled"] == "true"
    assert SCALE_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_missing_checkpoint_folder_is_an_error():
    class NoConf:
        def get(self, key, default=None):
            return default

    class NoContext:
        def getCheckpointDir(self):
            return None

    class Session:
        conf = NoConf()
        sparkContext = NoContext()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())
