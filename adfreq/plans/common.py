"""Shared building blocks of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfreq.operators.impressions import filter_valid_guid, project_impressions
from adfreq.sources.tables import read_table

# DuckDB spelling of the GUID test, used by the SQL statements that state
# what each report computes.
GUID_TEST_SQL = (
    "regexp_full_match(guid, "
    "'[a-fA-F0-9]{8}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{12}')"
)


def ad_views(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed ad log stored as the ``ad_views`` table."""
    return read_table(spark, folder, "ad_views")


def valid_impressions(log: DataFrame) -> DataFrame:
    """ad_id, site_id, site_url, guid of the rows with a well-formed GUID."""
    return filter_valid_guid(project_impressions(log))
