import pytest

from adfreq.jobs.erasure import ERASED_COUNTS_SQL, Erasure
from adfreq.plans.common import ad_views
from adfreq.schema import EXPOSURE_STATE_SCHEMA
from adfreq.sources.tables import read_table
from tests.helpers import bag, duck_over, guid, log_rows


@pytest.fixture()
def log(spark):
    # Made-up views: user 1 opts out once, in upper case; one view is of no user.
    return log_rows(spark, [
        {"guid": guid(1)}, {"guid": guid(1, upper=True), "opt_out": "1"}, {"guid": guid(2), "opt_out": "0"},
        {"guid": guid(2)}, {"guid": guid(2)}, {"guid": None}, {"guid": "-", "opt_out": "1"}, {"guid": " " + guid(1)},
    ])


@pytest.fixture()
def counts(spark):
    rows = [("a", "s", g, 1, 1, None, None) for g in (guid(1), guid(1, upper=True), guid(2))] + [(None, None, guid(2), 9, 0, None, None)]
    return spark.createDataFrame(rows, EXPOSURE_STATE_SCHEMA)


def test_stored_counts_lose_the_same_users(spark, sf001, scratch):
    erasure = Erasure(spark, scratch)
    erasure.run(ad_views(spark, sf001), read_table(spark, sf001, "exposure_counts"), 0)
    assert bag(erasure.counts.read(0).collect()) == bag(duck_over(sf001).execute(ERASED_COUNTS_SQL).fetchall())
