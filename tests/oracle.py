"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "bank_customers", "bank_accounts", "bank_transactions", "credit_reports", "watchlist_entities",
    "bank_landing_lines", "chess_landing", "person_landing", "shopper_profiles", "exchange_rates",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(df.columns) == len(con.sql(sql).columns)
    if ordered:
        assert got == want
    else:
        diff_a = Counter(got) - Counter(want)
        diff_b = Counter(want) - Counter(got)
        assert not diff_a and not diff_b, (list(diff_a.items())[:5], list(diff_b.items())[:5])
