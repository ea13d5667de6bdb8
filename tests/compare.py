"""Order-insensitive comparison of query results, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

FLOAT_TOLERANCE = 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sortable(row):
    return tuple(("~" if x is None else (repr(round(x[1], 4)) if isinstance(x, tuple) and x and x[0] == "f" else repr(x))) for x in row)


def _float_eq(a, b, abs_tol):
    return math.isclose(a, b, rel_tol=FLOAT_TOLERANCE, abs_tol=abs_tol)


def compare_rows(actual: list[tuple], expected: list[tuple], float_abs_tol: float = 1e-6) -> str | None:
    """None when both row multisets agree; else a short description of the first difference."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if len(a) != len(e):
        ca, ce = Counter(map(_sortable, a)), Counter(map(_sortable, e))
        only_a = list((ca - ce).elements())[:3]
        only_e = list((ce - ca).elements())[:3]
        return f"row count {len(a)} != {len(e)}; only actual {only_a}; only expected {only_e}"
    a.sort(key=_sortable)
    e.sort(key=_sortable)
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, tuple) and x and x[0] == "f" and isinstance(y, tuple) and y and y[0] == "f":
                if not _float_eq(x[1], y[1], float_abs_tol):
                    return f"column {i}: {x[1]} != {y[1]} in {ra}"
            elif x != y:
                return f"column {i}: {x!r} != {y!r}\n actual {ra}\n expected {re_}"
    return None
