"""Erasing users who opted out, from the view log and the stored counts.

The two results and the list of users are three snapshot tables, written one
after the other under one version number.  The list comes first.  A job stopped
between two writes is run again with the same version: it reads the list back
instead of looking for opted-out views, which may be gone from the log by then,
and writes only what is missing.  Readers go by ``erased_version``, so they never
see one table erased and the other not.

Snapshots from before an erasure, and the list itself, still name the users.
Remove them once no reader needs them; this job never deletes files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches, lower_hex
from adfreq.plans.common import GUID_TEST_SQL, ad_views
from adfreq.session import new_work_folder
from adfreq.sinks.versioned import VersionedTable
from adfreq.sources.tables import read_table

OPTED_OUT = "1"


def _user(column: str = "guid") -> Column:
    """The user behind a GUID in either case; null for text that is no GUID."""
    return F.when(guid_matches(column), lower_hex(column))


def opted_out_users(log: DataFrame) -> DataFrame:
    """(user): each user with at least one view that says so, in lower case."""
    return log.where(F.col("opt_out") == OPTED_OUT).select(_user().alias("user")).dropna().distinct()


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` (guid, ...) without those of ``users``; rows of no user stay.

    Such rows get keys of their own, which match nothing and spread over all
    tasks if the list is too long to be broadcast.
    """
    nobody = F.concat(F.lit("?"), F.xxhash64(*rows.columns).cast("string"))
    return rows.join(users, F.coalesce(_user(), nobody) == users["user"], "left_anti")


class Erasure:
    """The erased tables under ``root``: ``log`` and ``counts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.users = VersionedTable(spark, f"{root}/opted_out")
        self.log = VersionedTable(spark, f"{root}/log")
        self.counts = VersionedTable(spark, f"{root}/counts")

    def run(self, log: DataFrame, counts: DataFrame, version: int) -> None:
        """Writes both tables without the users who opted out in ``log``, and the
        log without any view marked as opted out, whoever saw it.  Run it again
        with the same version after a stop; a finished version stays as it is."""
        self.users.commit(opted_out_users(log), version)
        users = self.users.read(version)
        self.log.commit(without_users(log.where(~F.col("opt_out").eqNullSafe(OPTED_OUT)), users), version)
        self.counts.commit(without_users(counts, users), version)

    def erased_version(self) -> int | None:
        """The latest version that both tables have."""
        both = set(self.log.committed_versions()) & set(self.counts.committed_versions())
        return max(both, default=None)


def opt_out_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The view log without opted-out users, written together with the stored counts without them."""
    erasure = Erasure(spark, new_work_folder(spark, "erasure"))
    erasure.run(ad_views(spark, folder), read_table(spark, folder, "exposure_counts"), 0)
    return erasure.log.read(erasure.erased_version())


_USERS = f"SELECT lower(guid) FROM ad_views WHERE opt_out = '1' AND {GUID_TEST_SQL}"
_STAYS = f"NOT coalesce({GUID_TEST_SQL} AND lower(guid) IN ({_USERS}), false)"

OPT_OUT_ERASURE_SQL = f"SELECT * FROM ad_views WHERE opt_out IS DISTINCT FROM '1' AND {_STAYS}"

ERASED_COUNTS_SQL = f"SELECT * FROM exposure_counts WHERE {_STAYS}"
