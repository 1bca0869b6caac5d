"""Readers: delivered ad log files and the stored Parquet tables."""

from adfreq.sources.ad_log import classify_log_lines, parse_log_lines, read_ad_log, read_log_lines
from adfreq.sources.tables import read_table

__all__ = ["classify_log_lines", "parse_log_lines", "read_ad_log", "read_log_lines", "read_table"]
