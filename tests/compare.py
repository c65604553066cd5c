"""Multiset comparison of Spark and DuckDB results with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, cols=None) -> list[tuple]:
    cols = cols or list(pdf.columns)
    out = [tuple(_norm(x) for x in r) for r in pdf[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-6 * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    """The Spark result equals the reference rows as a multiset (columns by position; when the
    reference lists fewer columns, only those are compared, by name)."""
    s = spark_df.toPandas()
    if set(duck_df.columns) < set(s.columns):
        s = s[list(duck_df.columns)]
    cols = list(s.columns)
    duck_df = duck_df.copy()
    assert len(duck_df.columns) == len(cols), (list(duck_df.columns), cols)
    duck_df.columns = cols
    a, b = rows(s, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} reference rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"first differences: {bad[:3]}"
