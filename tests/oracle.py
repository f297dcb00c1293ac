"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "stop_words", "click_log", "buy_log", "reviews", "product_meta",
    "text_lines", "tweet_files", "device_log", "posts",
]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def mismatch(df, sql: str, base_dir: str) -> str | None:
    """None when the DataFrame equals the SQL result as a bag of rows."""
    cols, expected = duck_rows(sql, base_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = normalized(tuple(r) for r in df.collect())
    exp = normalized(expected)
    if got == exp:
        return None
    extra = [r for r in got if r not in set(exp)][:3]
    missing = [r for r in exp if r not in set(got)][:3]
    return f"{len(got)} rows vs {len(exp)}; only spark: {extra}; only sql: {missing}"
