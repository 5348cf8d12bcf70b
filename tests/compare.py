"""Multiset comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _as_text(t: dt.datetime) -> str:
    # Dates come back as midnight timestamps from some engines; compare a
    # midnight value as its date on both sides.
    if t.hour == t.minute == t.second == t.microsecond == 0:
        return t.date().isoformat()
    return t.isoformat()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return _as_text(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        return _as_text(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> str | None:
    """None when both frames hold the same rows (as multisets), else a short report."""
    cols = list(expected.columns)
    missing_cols = [c for c in cols if c not in actual.columns]
    if missing_cols:
        return f"missing columns {missing_cols}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    if a == e:
        return None
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    lost = list((ce - ca).elements())[:limit]
    return (f"rows actual={len(a)} expected={len(e)}; columns={cols}\n"
            f"  only in actual: {extra}\n  only in expected: {lost}")
