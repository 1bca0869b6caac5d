"""DataFrame-to-DataFrame operators.  Each returns a lazy DataFrame; nothing
here triggers a Spark job, so callers can chain them and Catalyst plans the
whole chain at once."""

from adfreq.operators.frequency import (
    filter_high_frequency,
    frequency_histogram,
    name_report_columns,
    sort_by_frequency,
    user_counts,
    user_frequency,
    views_per_key,
    with_position,
)
from adfreq.operators.impressions import (
    filter_valid_guid,
    invalid_guid_rows,
    project_impressions,
)

__all__ = [
    "filter_high_frequency",
    "filter_valid_guid",
    "frequency_histogram",
    "invalid_guid_rows",
    "name_report_columns",
    "project_impressions",
    "sort_by_frequency",
    "user_counts",
    "user_frequency",
    "views_per_key",
    "with_position",
]
