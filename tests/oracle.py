"""Compare a Spark result with a DuckDB query over the same Parquet store."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "client", "photographer", "sport", "sport_event", "photo_package", "enrollment", "purchase",
    "delivered_photo", "portfolio_photo", "registration", "purchase_request", "photo_upload",
    "stored_file",
]


def connect(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(store) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def diff(spark_df, store: str, sql: str, limit: int = 5) -> str:
    """Empty when the Spark result equals the SQL result as a multiset."""
    got_cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = connect(store).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(
            f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}; "
            f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}"
        )
    return "\n".join(problems)
