"""Helpers to compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("tracker_projects", "export_runs", "tracker_issues", "subtask_snapshot", "snapshot_lines", "delivery_plan")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone other than UTC proves that the reference SQL does not depend on it.
    con.execute("SET TimeZone = 'America/Sao_Paulo'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm_value(v) for v in row) for row in values)


def compare(spark_rows, sql_rows, columns) -> str | None:
    a, b = rows_of(spark_rows), rows_of(sql_rows)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return (f"columns {columns}\n{sum(a.values())} spark rows, {sum(b.values())} sql rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
