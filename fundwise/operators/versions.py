"""State of keyed rows after every arriving record, and the versions that follow from it.

Applying records one at a time, a column keeps its value until a record that carries it
arrives. Set-wise, the state after a record is, per column, the last carried value up to
there: a running window over the key's records in order of arrival, which Spark computes in
one sort with one row in memory. Stored rows take part as an arrival before all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORED = "_stored"


def running_state(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    carried: dict[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per stored row and per record of `batch`: the key, `order`, `keep`, whether the
    row is the stored one (`_stored`), the state of `columns` after it and, as struct
    `before`, the state ahead of it (null for a key's first row).

    `stored` has one row per key; `order` ranks the records and is null on stored rows.
    Copies of a record (equal in key and `order`) stay, and change nothing.
    """
    arrivals = batch.select(
        *keys, *order, *keep, F.lit(False).alias(STORED),
        *[F.when(carried[c], F.struct(F.col(c).alias("v"))).alias(c) for c in columns],
    )
    base = stored.select(*keys, *[c for c in (*order, *keep) if c in stored.columns], F.lit(True).alias(STORED),
                         *[F.struct(F.col(c).alias("v")).alias(c) for c in columns])
    ahead = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    so_far = ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = base.unionByName(arrivals, allowMissingColumns=True)
    state = rows.select(*keys, *order, *keep, STORED, *[F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in columns])
    return state.withColumn("before", F.lag(F.struct(*columns)).over(ahead))
