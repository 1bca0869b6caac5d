"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from adfreq.schema import LOG_FIELDS, LOG_SCHEMA

TABLES = ["ad_views", "ad_log_lines", "exposure_counts", "campaigns", "sites", "ads"]


def log_rows(spark, rows: list[dict]):
    """A 41-field log DataFrame from dicts naming only the fields that matter."""
    return spark.createDataFrame([tuple(r.get(f) for f in LOG_FIELDS) for r in rows], LOG_SCHEMA)


def guid(n: int, upper: bool = False) -> str:
    """A well-formed GUID numbered n, made up for the test."""
    g = f"{n:08x}-abcd-4ef0-8abc-def012345678"
    return g.upper() if upper else g


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, v)


def bag(rows) -> list:
    """Rows as a sorted multiset, nulls and floats made comparable."""
    return sorted(tuple(norm(x) for x in r) for r in rows)


def duck_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
