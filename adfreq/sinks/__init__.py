"""Writers of finished reports."""

from adfreq.sinks.report_file import REPORT_CSV_OPTIONS, read_report, write_report

__all__ = ["REPORT_CSV_OPTIONS", "read_report", "write_report"]
