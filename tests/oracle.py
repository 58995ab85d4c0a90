"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "journey_lines", "score_lines", "feed_files", "rule_store", "rule_docs", "rule_log",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def rows_of_spark(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {sum((spark_rows - duck_rows).values())}: {only_s}\nsql-only {sum((duck_rows - spark_rows).values())}: {only_d}"
