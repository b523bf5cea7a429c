"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from casecost.schemas import TABLES

LIBRARY = Path(__file__).resolve().parent.parent / "casecost"


def sql_text(relative: str) -> str:
    return (LIBRARY / relative).read_text()


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", round(v, 6).normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return ("f", str(v))
        return ("n", Decimal(repr(round(v, 6))).normalize() if abs(v) < 1e15 else Decimal(v).normalize())
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, source_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when the Spark result equals the SQL result, else a short report."""
    cols, expected = duckdb_rows(source_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got_rows]
        b = [tuple(_norm(v) for v in r) for r in expected]
        return None if a == b else "order or values differ"
    a, b = normalised(got_rows), normalised(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return f"{len(got_rows)} vs {len(expected)} rows; only in spark: {extra}; only in sql: {missing}"
