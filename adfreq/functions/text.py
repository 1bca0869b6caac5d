"""Expressions over raw log text: line kinds, campaign ids, view times and digests of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a 32-bit integer as logs write it: an optional minus sign, then
# digits.  Range is checked separately by a safe cast.
INT32_TEXT_PATTERN = r"\A-?[0-9]+\z"

# View time text: 'YYYY-MM-DD HH:MM:SS' with a real date and a real time.
VIEW_TIME_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def strip_final_cr(column: str | Column = "line") -> Column:
    """Removes one carriage return at the end of a line (CRLF files)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_kind(line: Column) -> Column:
    """'comment' for a line starting with '#', 'blank' for an empty line or one
    of only spaces, else 'data'.  A line starting with a space then '#' is data.
    """
    return (
        F.when(line.startswith("#"), F.lit("comment"))
        .when(F.ltrim(line) == "", F.lit("blank"))  # ltrim removes spaces only
        .otherwise(F.lit("data"))
    )


def campaign_id_from_text(text: Column) -> Column:
    """The campaign id as an INT, or null unless the text is an optional minus
    sign and digits within the 32-bit range."""
    return F.when(text.rlike(INT32_TEXT_PATTERN), text.try_cast("int"))


def strict_view_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of text that is exactly 'YYYY-MM-DD HH:MM:SS' and names a
    real date and time (read without zone); null for any other text."""
    def part(start: int, length: int) -> Column:
        # Fixed positions: the pattern check has already fixed the layout.
        return text.substr(start, length).cast("int")

    return F.when(
        text.rlike(VIEW_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )



def strict_view_instant(text: Column) -> Column:
    """As strict_view_time, but a TIMESTAMP instant with the text read as UTC,
    the type event-time watermarks require."""
    def part(start: int, length: int) -> Column:
        return text.substr(start, length).cast("int")

    return F.when(
        text.rlike(VIEW_TIME_PATTERN),
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
        ),
    )


def utc_date(instant: Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of the columns' values: rows have the same digest only if they are
    equal in every column, nulls being equal.  Each value goes in with its length,
    so no other split of the same text and no null gives the same bytes."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))
