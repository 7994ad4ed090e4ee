"""Exact order statistics per group without gathering a group into one task.

Rows are globally numbered in (group, value) order with the range-partitioned
dense key (a hot group spans many partitions); each group's first number comes
from a small per-group aggregate, so a value's 1-based position in its group is
`number - first + 1`. The rows at the wanted positions are then kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.operators.keys import with_surrogate_key


def nearest_rank_positions(n_col: str, fractions: Sequence[float]) -> dict[float, F.Column]:
    """1-based position ceil(p * n) for each fraction p (at least 1)."""
    return {p: F.greatest(F.lit(1), F.ceil(F.col(n_col) * F.lit(p))).cast("long") for p in fractions}


def exact_percentiles(
    df: DataFrame, group: str, value: str, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per `group` (null is a group): n and, for each fraction p, the value at position
    ceil(p * n) of the ascending values (nearest rank, no interpolation)."""
    rows = df.where(F.col(value).isNotNull()).select(group, value)
    numbered = with_surrogate_key(rows, "_rank", [F.col(group).asc_nulls_first(), F.col(value).asc()])
    firsts = numbered.groupBy(group).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("n"))
    positions = nearest_rank_positions("n", fractions)
    # Wanted global positions: one row per group and fraction (small: groups x fractions).
    wanted = firsts.select(
        group,
        "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), (F.col("_first") + positions[p] - 1).alias("_rank"))
            for p, name in zip(fractions, names)
        ])).alias("w"),
    ).select(group, "n", "w.name", "w._rank")
    picked = numbered.select("_rank", value).join(wanted, "_rank")
    return picked.groupBy(group, "n").pivot("name", list(names)).agg(F.first(value))


def rank_tolerance(n: int, relative: float = 0.01) -> int:
    return max(1, math.floor(relative * n))
