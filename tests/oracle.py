"""Compare a DataFrame with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("sheet_files", "sheet_rows", "search_terms", "search_responses",
          "episode_responses", "mention_patterns")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return float(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}")
