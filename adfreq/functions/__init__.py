"""Column expressions shared by the operators (all JVM-side built-ins)."""

from adfreq.functions.guid import GUID_PATTERN, guid_matches, guid_reason, is_valid_guid, lower_hex
from adfreq.functions.text import (
    INT32_TEXT_PATTERN,
    campaign_id_from_text,
    line_kind,
    strip_final_cr,
    strict_view_time,
)

__all__ = [
    "GUID_PATTERN",
    "INT32_TEXT_PATTERN",
    "campaign_id_from_text",
    "guid_matches",
    "guid_reason",
    "is_valid_guid",
    "line_kind",
    "lower_hex",
    "strict_view_time",
    "strip_final_cr",
]
