"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["police_cells", "open_data_records", "city_reports", "population_rows", "municipalities", "settlements",
          "office_terms", "term_targets", "holiday_dates", "catalog_pages"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict(), digits)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, cols: list[str]):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) AS q")
    return [tuple(canon(x) for x in r) for r in rel.fetchall()]


def diff(df, sql: str, root: str, show: int = 5) -> str | None:
    """None when the multisets of rows agree, else a short description of the difference."""
    cols, left = rows_of_spark(df)
    right = rows_of_sql(duck(root), sql, cols)
    a, b = Counter(left), Counter(right)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:show]
    only_sql = list((b - a).elements())[:show]
    return (f"rows spark={len(left)} sql={len(right)} cols={cols}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
