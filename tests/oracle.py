"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["click_events", "item_properties", "category_tree", "api_responses", "rec_impressions",
          "rec_requests", "event_csv_lines"]


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def canon(v, digits: int = 6):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        return tuple(canon(x, digits) for x in items)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(canon(x, digits) for x in rec))
    return sorted(out, key=lambda r: repr(r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    cols = df.columns
    data = []
    for r in rows:
        rec = []
        for x in r:
            if hasattr(x, "asDict"):
                x = tuple(x)
            rec.append(x)
        data.append(rec)
    return pd.DataFrame(data, columns=cols, dtype=object)


def assert_same(df, sql: str, root: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame equals the DuckDB result (as bags of rows)."""
    got = spark_frame(df)
    want = duckdb_frame(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; unexpected {extra}; missing {missing}")
    return len(g)
