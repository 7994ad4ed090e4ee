"""Dense surrogate keys (1..n in a given order) without a single-partition window.

The rows are range-partitioned on the order (a hot leading value is split across
partitions by the later sort columns), sorted within each partition and numbered
locally. Per-partition row counts, one row per partition, are turned into offsets
and broadcast back; their size is bounded by the partition count, not the data.
The numbered rows are checkpointed first, so both uses see the same partitioning
even if a task is retried or an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwise import config


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_surrogate_key(
    df: DataFrame, name: str, order: Sequence[Column], *, num_partitions: int | None = None
) -> DataFrame:
    """Add `name` (bigint) = 1..n following `order` (a total order over the rows)."""
    n = _partitions(df, num_partitions)
    config.checkpoint_dir(df.sparkSession)  # the shared checkpoint folder must be known
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = (partition id << 33) + row index within the partition.
    local = local.withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_idx") + 1).cast("long")
    )
    return numbered.drop("_pid", "_mono", "_idx", "_offset")


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add columns that are absent with their default; present columns (nulls too) stay."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})
