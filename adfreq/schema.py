"""Schemas of the ad log and of the relations derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 fields of an ad log line, in log order.  The first is an integer,
# the other 40 are text; the order binds values to names, since log files
# carry no header.
LOG_FIELDS: list[str] = [
    "campaign_id", "guid", "timestamp", "ad_id", "site_id", "site_url",
    "ad_type", "tag_type", "placement_id", "wild_card",
    "custom_1", "custom_2", "custom_3", "custom_4", "custom_5",
    "custom_6", "custom_7", "custom_8", "custom_9", "custom_10",
    "pass", "opt_out", "iframe", "weight", "size", "tactic", "visible",
    "exposure_time", "pre_ad_exposure", "post_ad_exposure", "campaign_imp_count",
    "referrer", "user_agent", "city", "state", "country", "zip_code",
    "language", "ip_address", "guidsource", "ad_server_cd",
]

LOG_SCHEMA = T.StructType(
    [T.StructField(LOG_FIELDS[0], T.IntegerType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in LOG_FIELDS[1:]]
)

# Every field as text: the shape a line has after splitting, before the
# campaign id is checked and typed.
LOG_TEXT_DDL = ", ".join(f"`{name}` STRING" for name in LOG_FIELDS)

# Columns the frequency jobs use, in the order they keep them.
IMPRESSION_COLUMNS: list[str] = ["ad_id", "site_id", "site_url", "guid"]

# Key of a user's exposure to one ad on one site.
EXPOSURE_KEY: list[str] = ["ad_id", "site_id", "guid"]

# The same per calendar day, and the key of per-day report rows.
DAY_EXPOSURE_KEY: list[str] = ["view_day", *EXPOSURE_KEY]
DAY_REPORT_KEY: list[str] = ["view_day", "ad_id", "site_id"]

# Stored per-user exposure counts.
EXPOSURE_STATE_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType(), True),
    T.StructField("site_id", T.StringType(), True),
    T.StructField("guid", T.StringType(), True),
    T.StructField("frequency", T.LongType(), True),
    T.StructField("url_frequency", T.LongType(), True),
    T.StructField("first_seen", T.TimestampNTZType(), True),
    T.StructField("last_seen", T.TimestampNTZType(), True),
])
