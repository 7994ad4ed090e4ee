"""Exact top-k search by inner product with MaxScore.

Every dimension is a term, and its posting list holds the component of each row of a shard.
For a query, the largest product that a term can add is known from the largest and smallest
component in its list. Terms are sorted by that bound. The last ones, which together can't
lift a row to the k-th best score so far, are not essential: the lists of the others are
traversed for all rows, and the rest is probed group by group, only for rows that can still
reach that score.

Rows are dealt over shards and queries over blocks; each shard meets each block in a task of
bounded size. The best matches of the shards are merged at the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwise.operators.graph import materialise, scratch
from fundwise.llm.vectors import is_sound, whole_vector

SHARD = 8192  # rows, or queries, that meet in one task
SLICE = 2048  # rows between two updates of the k-th best score
PROBED = 8  # terms probed at once


class Shard:
    """Posting lists of some rows, in slices; all sums of products are exact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest_query: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, lists = ids[order], vectors[order].T
        reach = int(np.abs(lists).max(axis=1, initial=0) @ largest_query)
        self.kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        self.high, self.low = lists.max(axis=1).astype(self.kind), lists.min(axis=1).astype(self.kind)
        self.slices = [(self.ids[k : k + SLICE], np.ascontiguousarray(lists[:, k : k + SLICE], self.kind)) for k in range(0, len(ids), SLICE)]

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those with id `own`; ties go to the smaller id."""
        query = query.astype(self.kind)
        bounds = np.maximum(query * self.high, query * self.low)
        terms = np.argsort(-bounds, kind="stable")
        query, left = query[terms], np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what terms from here on can add
        ids, scores = np.empty(0, np.int64), np.empty(0, self.kind)
        for rows, lists in self.slices:
            full = len(scores) == k
            least = scores[-1] if full else None
            essential = max(1, int(np.argmax(left < least))) if full and left[-1] < least else len(terms)
            found = query[:essential] @ lists[terms[:essential]]
            near = np.flatnonzero(rows != own)
            while full:
                near = near[found[near] + left[essential] >= least]
                if essential == len(terms) or not len(near):
                    break
                more = slice(essential, essential + PROBED)
                found[near] += query[more] @ lists[terms[more, None], near]
                essential = min(essential + PROBED, len(terms))
            ids, scores = np.append(ids, rows[near]), np.append(scores, found[near])
            if len(scores) > k:
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
            elif len(scores) == k:
                first = np.lexsort((ids, -scores))
                ids, scores = ids[first], scores[first]
        return ids, scores


def _matched(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Best rows of one shard for one block of queries."""
    found = []
    if len(rows) and len(queries):
        ids, vectors = (_numbers(rows[c]) for c in ("id", "vector"))
        wanted, turns, asked = (_numbers(queries[c]) for c in ("id", "turn", "vector"))
        asked = asked.reshape(len(wanted), -1)
        shard = Shard(ids, vectors.reshape(len(ids), -1), np.abs(asked).max(axis=0))
        for own, turn, query in zip(wanted, turns, asked):
            near, scores = shard.best(own, query, k)
            found.append((np.full(len(near), own), np.full(len(near), turn), near, scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
    return pa.table(dict(zip(("query", "turn", "id", "score"), map(pa.array, columns))))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten() if pa.types.is_list(values.type) else values)


def top_matches(
    rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k rows with the largest inner product for every query.

    Components count as floor(scale * x). Returns `query_id`, `rank` (from 1), the row's id
    and `score`; fewer rows where there are not k. Ties go to the smaller id. Rows with the
    query's own id are no matches for it. Ids are whole numbers.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do
    null ids; vectors of different length don't meet. Queries that are alike in id and
    vector are answered once, other queries of one id each. Empty tables give no rows; other
    columns are ignored. Fails on components of 2^24 or more after scaling.
    """
    value = F.col(vector_col).cast("array<double>")

    def whole(table: DataFrame) -> DataFrame:
        table = table.where(F.col(id_col).isNotNull() & is_sound(value))
        return table.select(F.col(id_col).cast("bigint").alias("id"), whole_vector(value, scale).alias("vector"))

    with scratch(rows.sparkSession, "matches") as tables:
        rows = tables.keep(whole(rows))
        asked = tables.keep(whole(queries).withColumn("turn", F.xxhash64("vector")).dropDuplicates(["id", "turn"]))
        shards, blocks = (max(1, -(-t.count() // SHARD)) for t in (rows, asked))

        def dealt(table: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
            """Every row in its own part, once for each part of the other side."""
            return table.withColumns({
                "size": F.size("vector"), own: F.pmod(F.xxhash64("id", "vector"), F.lit(number)),
                other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")),
            })

        cell = ["size", "shard", "block"]
        left, right = dealt(rows, "shard", shards, "block", blocks), dealt(asked, "block", blocks, "shard", shards)
        found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(partial(_matched, k), "query bigint, turn bigint, id bigint, score bigint")
        best = Window.partitionBy("query", "turn").orderBy(F.desc("score"), "id")
        merged = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return materialise(merged.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
