"""Reading delivered ad log files.

A log file is headerless tab-separated text with 41 fields per line.  Lines
starting with '#' are comments; empty lines and lines of only spaces carry
nothing.  Every other line is one view, repeats included.

Spark's CSV file source skips any line that trims to nothing, which would
drop a line of only tabs (a real, all-null row), and its integer parser
accepts text such as '+5'.  So lines are read with the text source, the
comment and blank rule is applied as a filter, and each remaining line is
split by ``from_csv`` (the same tokenizer the CSV source uses: quoted fields
may hold tabs, an unclosed quote takes the rest of the line, short lines are
padded with nulls and extra fields dropped).  The campaign id is parsed from
text with a strict rule.  All of it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.functions.text import campaign_id_from_text, line_kind, strip_final_cr
from adfreq.schema import LOG_FIELDS, LOG_TEXT_DDL

# Reader options of the log format: tab separator, double-quote quoting.  A
# backslash is an ordinary character, also before a closing quote.
LOG_CSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": "", "mode": "PERMISSIVE"}


def read_log_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Raw lines of every log file under ``path`` as a single ``line`` column.

    Files whose names start with '_' or '.' are skipped, as Spark's file
    listing does for all sources.  Only ``line_sep`` ends a line; the final
    carriage return of CRLF files is left for the parser to remove.
    """
    return spark.read.option("lineSep", line_sep).text(path).select(F.col("value").alias("line"))


def parse_log_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """Parses log lines into the typed 41-field log, without one final carriage
    return; comment and blank lines give no row.  Any extra columns of ``lines`` are dropped."""
    line = strip_final_cr(F.col(line_column))
    fields = F.from_csv(line, LOG_TEXT_DDL, LOG_CSV_OPTIONS)
    # The parse is a generator (inline of a one-element array) so it runs
    # once per line: as a plain projection, filters on parsed fields (the
    # GUID test) would be pushed below it with the parse copied into them.
    parsed = (
        lines.where(line_kind(line) == "data")
        .select(F.inline(F.array(fields)))
    )
    return parsed.select(
        campaign_id_from_text(F.col("campaign_id")).alias("campaign_id"),
        *[F.col(f"`{name}`") for name in LOG_FIELDS[1:]],
    )


def read_ad_log(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Reads a log file, or a folder of them, as one 41-column table."""
    return parse_log_lines(read_log_lines(spark, path, line_sep))


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Audits raw lines: kind (comment, blank, data), field count and the
    first problem of a data line.

    field_count counts pieces split at every tab, quotes ignored.  problem is
    the first that applies of 'quote' (a double quote anywhere), 'short'
    (fewer than 41 pieces), 'long' (more than 41) and 'bad_campaign_id' (a
    non-empty first piece that is not a 32-bit integer).
    """
    line = strip_final_cr(F.col("line"))
    kind = line_kind(line)
    pieces = F.split(line, "\t", -1)
    first = F.get(pieces, 0)
    n = len(LOG_FIELDS)
    field_count = F.when(kind == "data", F.size(pieces))
    problem = F.when(
        kind == "data",
        F.when(F.instr(line, '"') > 0, F.lit("quote"))
        .when(F.size(pieces) < n, F.lit("short"))
        .when(F.size(pieces) > n, F.lit("long"))
        .when((first != "") & campaign_id_from_text(first).isNull(), F.lit("bad_campaign_id")),
    )
    return lines.select(
        "line_id", "file_name", "line_no",
        kind.alias("kind"),
        field_count.cast("int").alias("field_count"),
        problem.alias("problem"),
    )
