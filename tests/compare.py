"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (datetime.datetime, datetime.date)):
        return v.item()
    return v


def sort_key(row):
    return tuple(
        (0, "") if x is None else (1, f"{x:.6f}") if isinstance(x, float) else (1, str(x)) for x in row
    )


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def diff_rows(left, right, rel=1e-9):
    """Pairs of rows that differ after sorting both sides; None when the
    counts differ."""
    if len(left) != len(right):
        return None
    a = sorted(left, key=sort_key)
    b = sorted(right, key=sort_key)
    return [(x, y) for x, y in zip(a, b) if not all(close(p, q, rel) for p, q in zip(x, y))]
