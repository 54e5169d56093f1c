"""Compare a Spark result with a DuckDB statement over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

SNAPSHOT_TABLES = ("event_export", "archives", "landing_files", "feed_listing", "country_lookup")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _sort_key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(_norm(v))) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return _norm(x) == _norm(y)


def rows_close(got, expected) -> bool:
    """Rows equal up to floating-point summation order (relative 1e-9)."""
    if len(got) != len(expected):
        return False
    a = sorted(got, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    return all(len(r) == len(s) and all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def diff(spark_df: DataFrame, folder: str, sql: str, ordered: bool = False) -> str | None:
    """``None`` when the Spark rows equal the SQL rows (as a multiset, or in order)."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        if len(got) != len(expected):
            return f"row counts differ: spark {len(got)} sql {len(expected)}"
        for i, (r, e) in enumerate(zip(got, expected)):
            if len(r) != len(e) or not all(_close(x, y) for x, y in zip(r, e)):
                return f"order or rows differ at {i}: spark {r} sql {e}"
        return None
    a, b = normalised(got), normalised(expected)
    if a == b or rows_close(got, expected):
        return None
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (f"rows differ: spark {len(got)} sql {len(expected)}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
