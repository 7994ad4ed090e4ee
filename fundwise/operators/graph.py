"""Connected components of a link table, by repeated contraction.

In each round every node moves to the neighbour (or itself) that comes first in a
fresh pseudo-random order, and links are redrawn between the nodes moved to. Each
round removes a constant share of the nodes, whatever the shape of the graph, so
long chains and stars both end after a few rounds. Only keyed joins and
aggregations are used; a node with very many links is pre-aggregated per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwise import config

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the session's checkpoint folder and go on from there."""
    config.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _delete(spark: SparkSession, path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """Tables written to one new folder in the shared checkpoint location."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.count = spark, config.scratch_path(spark, name), 0
        self.paths: dict[int, tuple[str, DataFrame]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back: its size is then known to the optimizer."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path, kept
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that no later step reads."""
        for table in tables:
            _delete(self.spark, self.paths.pop(id(table))[0])


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Scratch]:
    """A Scratch whose folder is deleted at the end; nothing lazy may outlive it.

    Every step ends in a written table, so its shuffle files go as soon as it is done.
    """
    made, before = Scratch(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        _delete(spark, made.path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in `links` (two columns of one type).

    Returns `node, component`: one row per node, `component` the smallest node of its
    component. Links with a null end join nothing; a node that only links to itself is
    returned alone. An empty table gives an empty result.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    with scratch(links.sparkSession, "components") as tables:
        links = tables.keep(links.distinct())
        placed = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
        links = links.where("a <> b")
        turn = 0
        while not links.isEmpty():
            turn += 1
            order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("o"), F.col(c).alias("to"))
            both = links.select("a", "b").union(links.select("b", "a"))
            moves = both.groupBy("a").agg(F.min(order("b")).alias("near"))
            moves = tables.keep(moves.select("a", F.least("near", order("a"))["to"].alias("to")))
            left, right = moves.toDF("a", "a_to"), moves.toDF("b", "b_to")
            links = tables.keep(
                links.join(left, "a").join(right, "b").where("a_to <> b_to")
                .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct()
            )
            # Only nodes with a link still open can move again.
            placed = placed.join(moves, placed["at"] == moves["a"], "left").select("node", F.coalesce("to", "at").alias("at"))
        smallest = placed.groupBy("at").agg(F.min("node").alias("component"))
        return materialise(placed.join(smallest, "at").select("node", "component"))
