"""Projection and GUID filtering of the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adfreq.functions.guid import guid_matches, guid_reason, is_valid_guid
from adfreq.schema import IMPRESSION_COLUMNS


def project_impressions(log: DataFrame) -> DataFrame:
    """Keeps ad_id, site_id, site_url and guid, in that order.

    Selecting early lets Spark prune the scan to four of the 41 columns.
    """
    return log.select(*IMPRESSION_COLUMNS)


def filter_valid_guid(df: DataFrame, column: str = "guid") -> DataFrame:
    """Keeps rows whose GUID is well formed; repeated rows stay repeated."""
    return df.where(guid_matches(column))


def invalid_guid_rows(log: DataFrame, column: str = "guid") -> DataFrame:
    """Rows dropped by the GUID test, with the reason: null, empty,
    placeholder or malformed.  Together with filter_valid_guid it partitions
    the log: every row lands in exactly one of the two."""
    return log.where(~is_valid_guid(column)).withColumn("reason", guid_reason(column))
