"""Multiset comparison of query results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(actual, expected, limit: int = 5) -> str:
    a, e = normalize_rows(actual), normalize_rows(expected)
    missing = list((e - a).items())[:limit]
    extra = list((a - e).items())[:limit]
    return f"actual={sum(a.values())} expected={sum(e.values())}\nmissing={missing}\nextra={extra}"


def same_multiset(actual, expected) -> bool:
    return normalize_rows(actual) == normalize_rows(expected)
