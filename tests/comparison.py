"""Helpers for comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("job_movements", "code_dictionary", "occupation_directory", "soc_structure", "task_statements",
          "task_usage", "task_modes", "occupation_crosswalk")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[Counter, Counter]:
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    return a - b, b - a
