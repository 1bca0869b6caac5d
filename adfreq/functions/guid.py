"""The GUID test that decides which views belong to a known user.

A GUID is valid when the whole stored value is 8-4-4-4-12 hexadecimal digits
of either case joined by hyphens.  Only the shape is checked: version and
variant digits are not, so the all-zero UUID is a user.  The value is never
trimmed or re-cased, so two spellings of one UUID stay two users.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard UUID text: 8-4-4-4-12 hex digits of either case.  \A and \z anchor
# the whole value; a plain "$" would also accept a value ending in a line
# feed, which is not a well-formed GUID.
GUID_PATTERN = (
    r"\A[a-fA-F0-9]{8}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{12}\z"
)

# Stand-ins that loggers write when no user id is known.
PLACEHOLDER_GUIDS = ["unsupported", "-"]


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_valid_guid(column: str | Column = "guid") -> Column:
    """True for a well-formed GUID; false for anything else, null included."""
    return F.coalesce(guid_matches(column), F.lit(False))


def guid_matches(column: str | Column = "guid") -> Column:
    """The GUID test as a filter condition: null for a null GUID, which a
    filter drops.  Being null-intolerant, it lets Spark infer IsNotNull and
    push that into the Parquet scan."""
    return _col(column).rlike(GUID_PATTERN)


def guid_reason(column: str | Column = "guid") -> Column:
    """Quality class of a GUID: valid, null, empty, placeholder or malformed."""
    c = _col(column)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(c.isin(*PLACEHOLDER_GUIDS), F.lit("placeholder"))
        .when(c.rlike(GUID_PATTERN), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def lower_hex(column: str | Column = "guid") -> Column:
    """Maps the letters A-F to a-f and leaves every other character alone."""
    return F.translate(_col(column), "ABCDEF", "abcdef")
