"""Compare a Spark result with a DuckDB statement of it, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

FEED_TABLES = ["listing_raw", "city_lookup", "type_bounds", "dashboard_filters", "feed_lines",
               "refresh_log"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return None
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x) if x is not None else "")
                 for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 \
                    and v.microsecond == 0:
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=_key)


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b)
           if not all(same_value(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
