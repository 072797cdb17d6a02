"""Row-set comparison between a Spark DataFrame and rows from DuckDB or Python."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FEED_TABLES = [
    "cardholders", "cards", "merchants", "card_payments", "disputes", "source_config",
    "stored_dim_customer", "stored_dim_card", "stored_dim_merchant", "stored_dim_date", "stored_fact_transactions",
]


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, expected_rows, columns=None, digits=6):
    got = normalize(spark_rows(df, columns), digits)
    exp = normalize(expected_rows, digits)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"row sets differ: got {len(got)} rows, expected {len(exp)}\n"
            f"  expected but missing: {missing}\n  present but unexpected: {extra}"
        )


def duck_rows(con, sql, columns=None):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows

def duck(feed_dir: str):
    """A DuckDB connection with each feed table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(feed_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
