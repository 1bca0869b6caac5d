"""Ad frequency analytics on Spark.

Finds ads shown to the same people too often: parses tab-separated ad
impression logs, keeps views with a well-formed user GUID, counts views per
ad, site and user, and reports how many users sit at each frequency above a
threshold.  Every step is a DataFrame-to-DataFrame function built from Spark's
own operators, so Catalyst plans the whole chain and the work scales with the
cluster.

The most used entry points are importable from here::

    from adfreq import read_ad_log, ad_frequency_report, write_report
"""

from adfreq.plans.reports import ad_frequency_report, ad_frequency_report_sql
from adfreq.schema import LOG_FIELDS, LOG_SCHEMA
from adfreq.sinks.report_file import write_report
from adfreq.sources.ad_log import read_ad_log

__all__ = [
    "LOG_FIELDS",
    "LOG_SCHEMA",
    "ad_frequency_report",
    "ad_frequency_report_sql",
    "read_ad_log",
    "write_report",
]
