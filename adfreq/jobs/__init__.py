"""Command-line jobs: log files in, report file or tables out."""
