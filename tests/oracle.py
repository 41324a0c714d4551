"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "postsecondary_enrollment",
    "hs_completion",
    "school_directory",
    "district_directory",
    "value_data",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())  # DuckDB's frames hold dates as timestamps
    if v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(x, digits) for x in rec)] += 1
    return out


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 9) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset; returns the row count."""
    expected = duckdb_result(data_dir, sql)
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, digits)
    e = rows_of(expected, digits)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; only in Spark: {only_a}; only in SQL: {only_e}"
        )
    return sum(a.values())
