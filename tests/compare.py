"""Order-insensitive comparison of result rows with a numeric tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

# Rounded outputs may differ in the last place between engines (binary versus
# decimal half-up rounding), so numbers compare within this absolute tolerance.
TOLERANCE = 0.0101


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append((1, round(v, 1)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, tol: float = TOLERANCE) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = TOLERANCE) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted, e_sorted = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            assert same_value(x, y, tol), f"row {a} differs from {e}"
