"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from floorpace.plans.sql import statement


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str, tables, sql: str):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql)


def assert_matches(df, folder: str, tables, name: str):
    """Assert a Spark DataFrame equals the named reference SQL over a folder."""
    rel = duck(folder, tables, statement(name))
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], (rel.columns, df.columns)
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
