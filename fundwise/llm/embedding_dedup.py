"""Near-duplicate embedding vectors by NN-descent.

Every vector has a list of its best neighbours, whatever their cosine. The first ones come
from random hyperplane codes: vectors are sorted by code, several times with other
hyperplanes, and each is compared with those next to it. Then the neighbours of a vector
are compared with each other, since a neighbour of a neighbour is likely a neighbour, until
the lists settle. Only then does the threshold say which neighbours are linked.

Near neighbours in a vector's own group of linked vectors would soon fill its list and hide
links to other groups, so those of other groups have places of their own. After groups have
joined, the search goes on until no list links two groups. An audit compares a sample of
vectors with all others. Links that it finds between groups always join them, and more
hyperplanes are drawn until a fresh sample shows none; a search that still misses too many
links at the end fails.

All links of a vector lie within its group, so they are counted there exactly, in pairs
of bounded blocks. Equal vectors are handled once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwise.operators.graph import connected_components, materialise

TABLES = 12  # sorted orders per attempt
BESIDE = 4  # rows compared with each row of an order
LIST = 8  # neighbours kept in a vector's own group, and as many in others
SETTLED = 0.001  # share of new neighbours at which lists count as settled
BLOCK = 1000  # vectors per block when links are counted
AUDITED = 1000  # vectors compared with all others, at least; more in tables of over a million
ATTEMPTS = 8
RECALL = 0.999  # share of an audit's links that the last attempt must have found


def _vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors, one per row, for vectors of one length."""
    flat = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _coded(first: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size in np.unique(sizes := np.asarray(batch.column("size"))):
            part = batch.filter(pa.array(sizes == size))
            units = _vectors(part.column("vector"))
            for table in range(first, first + TABLES):
                planes = np.random.default_rng([table, int(size)]).standard_normal((int(size), 62))
                codes = (units @ planes > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                columns = {"turn": pa.array(np.full(len(part), table, np.int32)), "code": pa.array(codes)}
                yield pa.RecordBatch.from_pydict(columns | {c: part.column(c) for c in ("place", "size", "vector", "node")})


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the few rows before it; the last rows of a batch stay for the next one."""
    last: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([last, rows]).combine_chunks() if last is not None else rows
        last = rows.slice(max(0, len(rows) - BESIDE))
        keys = list(zip(*(np.asarray(rows[c]).tolist() for c in ("turn", "place", "size"))))
        changes = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
        for start, end in zip([0, *changes], [*changes, len(keys)]):
            part = rows.slice(start, end - start).combine_chunks()
            nodes, units = np.asarray(part["node"]), _vectors(part["vector"].combine_chunks())
            for gap in range(1, min(BESIDE, len(nodes) - 1) + 1):
                cosines = np.einsum("ij,ij->i", units[gap:], units[:-gap])
                columns = [nodes[gap:], nodes[:-gap], cosines]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine"])


def _among_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector; a pair goes to each end whose list it can still enter."""
    for batch in batches:
        ends, near = np.asarray(batch.column(0).offsets), batch.column(0).values
        nodes, components, fresh, inner, outer = (
            near.field(c).to_numpy(zero_copy_only=False) for c in ("node", "component", "fresh", "inner", "outer")
        )
        vectors, found = near.field("vector"), []
        for start, end in zip(ends[:-1], ends[1:]):
            units, here = _vectors(vectors.slice(start, end - start)), slice(start, end)
            cosines, inside = units @ units.T, components[here, None] == components[None, here]
            better = cosines > np.where(inside, inner[here, None], outer[here, None])
            better &= fresh[here, None] | fresh[None, here]
            np.fill_diagonal(better, False)
            i, j = np.nonzero(better)
            found.append((nodes[start + i], nodes[start + j], cosines[i, j], inside[i, j]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "cosine", "inside"])


def _count_block(threshold: float, group: pd.DataFrame) -> pd.DataFrame:
    units = np.array(group["vector"].tolist(), dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    one, two = (group["block"] == group[c] for c in ("low", "high"))
    near = units[one] @ units[two].T >= threshold
    copies, nodes = group["copies"].to_numpy(), group["node"].to_numpy()
    if group["low"].iloc[0] == group["high"].iloc[0]:
        np.fill_diagonal(near, False)
        return pd.DataFrame({"node": nodes, "n": near @ copies})
    n = np.r_[near @ copies[two], copies[one] @ near]
    return pd.DataFrame({"node": np.r_[nodes[one], nodes[two]], "n": n})


def _best(pairs: DataFrame) -> DataFrame:
    """The best neighbours of every `a`, in its own component and in others; a pair met before is not fresh."""
    pairs = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.first("inside").alias("inside"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("cosine"), "b"))
    return materialise(pairs.withColumn("rank", rank).where(F.col("rank") <= LIST).drop("rank"))


def _placed(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs `a, b, cosine` with the components of both ends, all fresh."""
    for end in ("a", "b"):
        pairs = pairs.join(components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end)
    return pairs.select("a", "b", "cosine", "a_in", "b_in", (F.col("a_in") == F.col("b_in")).alias("inside"), F.lit(True).alias("fresh"))


def _joined(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """Components after those of each pair have become one."""
    merged = connected_components(pairs).toDF("component", "whole")
    return materialise(components.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component")))


def _descended(lists: DataFrame, vectors: DataFrame, components: DataFrame) -> DataFrame:
    """Compare neighbours of neighbours until the lists settle."""
    members = vectors.select("node", "vector").join(components, "node")
    while lists.where("fresh").count() > SETTLED * lists.count():
        full = lambda inside: F.when(F.count_if(F.col("inside") == inside) == LIST, F.min(F.when(F.col("inside") == inside, F.col("cosine"))))
        worst = lists.groupBy(F.col("a").alias("node")).agg(full(True).alias("inner"), full(False).alias("outer"))
        known = members.join(worst, "node", "left").fillna(-2.0, ["inner", "outer"])
        turned = F.row_number().over(Window.partitionBy("b", "inside").orderBy(F.xxhash64("a", "b")))
        back = lists.withColumn("rank", turned).where(F.col("rank") <= LIST).select(F.col("b").alias("centre"), F.col("a").alias("node"), "fresh")
        around = lists.select(F.col("a").alias("centre"), F.col("b").alias("node"), "fresh").union(back)
        around = around.groupBy("centre", "node").agg(F.max("fresh").alias("fresh")).join(known, "node")
        near = around.groupBy("centre").agg(
            F.collect_list(F.struct("node", "component", "fresh", "inner", "outer", "vector")).alias("near"), F.max("fresh").alias("fresh")
        )
        more = near.where("fresh").select("near").mapInArrow(_among_neighbours, "a bigint, b bigint, cosine double, inside boolean")
        lists = _best(lists.withColumn("fresh", F.lit(False)).unionByName(more.withColumn("fresh", F.lit(True))))
    return lists


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least `threshold`.

    Returns one row per input row: the id, `n_links` (other rows linked directly),
    `component_id` (smallest id reachable by links, itself included) and `kept` (whether
    that is its own id). Rows with a null label, and vectors that are null, zero or hold
    null or non-finite numbers, link with nothing. Repeated rows link with each other.
    Ids are integers; other columns are ignored.
    """
    value = F.col("vector")
    sound = F.col("place").isNotNull() & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("place"), F.col(vector_col).cast("array<double>").alias("vector"))
    key = F.when(F.coalesce(sound, F.lit(False)), F.struct(F.xxhash64("place", "vector").alias("x"), F.hash("vector", "place").alias("y")))
    rows = materialise(rows.withColumn("key", key))
    groups = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first(F.xxhash64("place")).alias("place"), F.first("vector").alias("vector")
    )
    vectors = materialise(groups.withColumn("size", F.size("vector")))
    components, pairs = materialise(vectors.select("node", F.col("node").alias("component"))), None
    for attempt in range(ATTEMPTS):
        coded = vectors.select("place", "size", "vector", "node").mapInArrow(
            partial(_coded, attempt * TABLES), "turn int, code bigint, place bigint, size int, vector array<double>, node bigint"
        )
        order = ["turn", "place", "size", "code", "node"]
        beside = coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_beside, "a bigint, b bigint, cosine double")
        beside = beside.union(beside.select("b", "a", "cosine")).distinct()
        pairs = beside if pairs is None else pairs.union(beside)
        while True:
            lists = _best(_placed(pairs, components).drop("a_in", "b_in"))
            pairs = _descended(lists, vectors, components).select("a", "b", "cosine")
            links = materialise(_placed(pairs.where(F.col("cosine") >= threshold), components).where("not inside").select("a_in", "b_in").distinct())
            if links.isEmpty():
                break
            components = _joined(components, links)
        audit = _audit(vectors, components, threshold, attempt)
        missed = audit.where("a_in <> b_in")
        if missed.isEmpty():
            break
        recall = audit.agg(F.sum(F.when(F.col("a_in") == F.col("b_in"), F.col("n")).otherwise(0)) / F.sum("n")).first()[0]
        components = _joined(components, missed.select("a_in", "b_in"))
    else:
        if recall < RECALL:
            raise RuntimeError(f"the search found only {recall:.2%} of the links of sampled vectors")
    return _counted(rows, vectors, components, threshold).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def _audit(vectors: DataFrame, components: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Links between a sample of vectors and all others, as numbers `n` per pair of components `a_in, b_in`."""
    members = vectors.select("node", "place", "size", "vector").join(components, "node")
    number = max(AUDITED, int(vectors.count() ** 0.5))
    sample = members.orderBy(F.xxhash64("node", F.lit(turn))).limit(number).toPandas()
    units = {}
    for (place, size), part in sample.groupby(["place", "size"]):
        matrix = np.array(part["vector"].tolist(), dtype=np.float64)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        units[place, size] = part["node"].to_numpy(), part["component"].to_numpy(), matrix

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, sizes = np.asarray(batch.column("place")), np.asarray(batch.column("size"))
            for (place, size), (nodes, groups, matrix) in units.items():
                part = batch.filter(pa.array((places == place) & (sizes == size)))
                if len(part):
                    near = _vectors(part.column("vector")) @ matrix.T >= threshold
                    i, j = np.nonzero(near & (np.asarray(part.column("node"))[:, None] != nodes))
                    pairs, n = np.unique(np.c_[np.asarray(part.column("component"))[i], groups[j]], axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (pairs[:, 0], pairs[:, 1], n)], ["a_in", "b_in", "n"])

    found = members.mapInArrow(compare, "a_in bigint, b_in bigint, n bigint")
    return materialise(found.groupBy("a_in", "b_in").agg(F.sum("n").alias("n")))


def _counted(rows: DataFrame, vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select("component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = vectors.join(components, "node").join(sizes, "component")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = members.select("component", "node", "copies", "vector", "block", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "vector", "block"
    )
    counts = pairs.groupBy("component", "low", "high").applyInPandas(lambda g: _count_block(threshold, g), "node bigint, n bigint")
    counts = counts.groupBy("node").agg(F.sum("n").alias("n"))
    known = vectors.select("key", "node", "copies").join(components, "node", "left").join(counts, "node", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
