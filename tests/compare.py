"""Order-insensitive comparison of query results."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.to_integral_value() or True else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_rows, duck_rows, columns):
    a = normalize(spark_rows, columns)
    b = normalize(duck_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, float) and isinstance(cy, float):
                assert math.isclose(cx, cy, rel_tol=1e-9, abs_tol=1e-12), (name, x, y)
            else:
                assert cx == cy, (name, x, y)
