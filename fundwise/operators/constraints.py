"""Table constraints checked before a write is published.

One aggregation counts breaches of NOT NULL, text width and decimal range rules;
key uniqueness is a grouped count (a shuffle on the key), so it is optional.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintError(ValueError):
    """A table breaks one of its constraints."""


def violations(
    df: DataFrame,
    *,
    not_null: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
    keys: Sequence[str] = (),
) -> dict[tuple[str, str], int]:
    """Breach counts by (rule, column): 'not_null', 'too_long', 'out_of_range'
    (a decimal column holding more integer digits than its type, e.g. after a sum)
    and 'duplicate_key' (rows whose key occurs more than once)."""
    checks = {}
    for c in not_null:
        checks[("not_null", c)] = F.count_if(F.col(c).isNull())
    for c, w in (widths or {}).items():
        checks[("too_long", c)] = F.count_if(F.length(c) > w)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            limit = 10 ** (f.dataType.precision - f.dataType.scale)
            checks[("out_of_range", f.name)] = F.count_if(F.abs(F.col(f.name)) >= F.lit(limit))
    found: dict[tuple[str, str], int] = {}
    if checks:
        row = df.agg(*[expr.alias(f"{rule}:{col}") for (rule, col), expr in checks.items()]).first()
        found = {k: int(row[f"{k[0]}:{k[1]}"]) for k in checks if row[f"{k[0]}:{k[1]}"]}
    if keys:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.sum("count")).first()[0]
        if dup:
            found[("duplicate_key", ",".join(keys))] = int(dup)
    return found


def check(df: DataFrame, **rules) -> None:
    """Raise ConstraintError naming every breached rule."""
    found = violations(df, **rules)
    if found:
        detail = ", ".join(f"{r} on {c}: {n}" for (r, c), n in sorted(found.items()))
        raise ConstraintError(detail)
