"""Order-insensitive comparison of result rows from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "") if math.isnan(v) else (2, f"{v:.6e}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Fails unless both row lists hold the same rows, in any order, floats within ``rel``."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
