"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row is a leaf. The leaves of a group (such as a source), in order of their ids, are
hashed in runs of three, then those digests again, until one is left, the group's subroot;
the subroots, in order of the groups, lead to the root in the same way. All digests are
lower-case hexadecimal SHA-256, hashed as text.

To check a row as it is now, its new leaf is folded up to the root. A parent keeps a copy of
its hash state before each child: folding resumes the state that stands before the changed
child and hashes only the replacement and the siblings to its right.

The tree is built in blocks of 3^8 consecutive nodes, so a group of any size is spread over
many tasks, and 10^11 rows take three layers of blocks. On the way up a block returns only
its top. On the way back it gets the parents above it, whose states then serve all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import Scratch, materialise, scratch
from fundwise.operators.keys import with_surrogate_key

RUN = 3  # children of a parent
LEVELS = 8  # of a block
BLOCK = RUN**LEVELS

_PATHS = "tree bigint, place bigint, subroot string, path array<struct<slot: int, run: array<string>>>"
_ARROW_PATHS = pa.schema([
    ("tree", pa.int64()), ("place", pa.int64()), ("subroot", pa.string()),
    ("path", pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))),
])


class Parent:
    """A parent node with a copy of its hash state before each child."""

    def __init__(self, children: Sequence[str]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Digest of the parent with `replacement` as its child at `slot`."""
        state = self.states[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join([*self.children[:slot], *self.children[slot + 1 :]])


def raised(nodes: Sequence[str], height: int) -> tuple[list[list[Parent]], str]:
    """Parents of each of the `height` levels above some consecutive nodes, and the digest on top."""
    levels = []
    for _ in range(height):
        levels.append([Parent(nodes[k : k + RUN]) for k in range(0, len(nodes), RUN)])
        nodes = [p.digest for p in levels[-1]]
    return levels, nodes[0]


def _parents(levels: list[list[Parent]], k: int) -> list[tuple[Parent, int]]:
    """The parents above the k-th node of a block, each with the slot that leads to the node."""
    return [(level[k // RUN ** (n + 1)], k // RUN**n % RUN) for n, level in enumerate(levels)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another, from rows sorted by tree and place."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["tree"], row["block"]) != (rows[0]["tree"], rows[0]["block"]):
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _topped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tops: list[dict] = []
    for nodes in _blocks(batches):
        first, (_, top) = nodes[0], raised([r["digest"] for r in nodes], nodes[0]["height"])
        tops.append({"tree": first["tree"], "place": first["block"], "digest": top, "n": first["n"]})
        if len(tops) == 1000:
            yield pa.RecordBatch.from_pylist(tops)
            tops = []
    if tops:
        yield pa.RecordBatch.from_pylist(tops)


def _pathed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from every node of a block to the root; the block's first row brings the upper part."""
    for above, *nodes in _blocks(batches):
        levels, _ = raised([r["digest"] for r in nodes], nodes[0]["height"])
        out = []
        for k, node in enumerate(nodes):
            path = [{"slot": slot, "run": parent.children} for parent, slot in _parents(levels, k)]
            out.append({"tree": node["tree"], "place": node["place"], "subroot": above["subroot"], "path": path + above["path"]})
        for k in range(0, len(out), 500):
            yield pa.RecordBatch.from_pylist(out[k : k + 500], schema=_ARROW_PATHS)


def _folded(with_proof: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the current leaf of every row to the root."""
    for above, *nodes in _blocks(batches):
        levels, _ = raised([r["digest"] for r in nodes], nodes[0]["height"])
        upper = [(Parent(step["run"]), step["slot"]) for step in above["path"]]
        upper_siblings = [parent.siblings(slot) for parent, slot in upper]
        ids, leaves, proofs, digests, folded = [], [], [], [], []
        for k, node in enumerate(nodes):
            steps, digest = _parents(levels, k), node["now"]
            proof = [parent.siblings(slot) for parent, slot in steps] + upper_siblings
            for parent, slot in steps + upper:
                digest = parent.fold(slot, digest)
            ids.append(node["id"])
            leaves.append(node["digest"])
            proofs.append(proof if with_proof else None)
            digests.append(sha256("".join(proof).encode()).hexdigest())
            folded.append(digest)
        columns = {"id": pa.array(ids, pa.int64()), "leaf": pa.array(leaves), "subroot": pa.array([above["subroot"]] * len(ids))}
        columns |= {"proof_sha256": pa.array(digests), "folded_root": pa.array(folded)}
        if with_proof:
            columns["proof"] = pa.array(proofs, pa.list_(pa.string()))
        yield pa.RecordBatch.from_pydict(columns)


def field_text(value: Column) -> Column:
    """A value as it enters a leaf: `-` for null, else its length in UTF-8 bytes, a colon and the text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _in_blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Nodes sorted block by block; `above` adds the path over each block in front."""
    powers = F.array(*[F.lit(RUN**k).cast("bigint") for k in range(LEVELS)])
    nodes = nodes.withColumns({
        "block": F.expr(f"place div {BLOCK}"),
        "height": F.size(F.filter(powers, lambda power: power < F.col("n"))),
    })
    if above is not None:
        nodes = nodes.unionByName(above.withColumns({"block": F.col("place"), "place": F.lit(-1)}), allowMissingColumns=True)
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(tasks, "tree", "block").sortWithinPartitions("tree", "block", "place")


def _climbed(tables: Scratch, nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The given nodes and the tops of their blocks, layer by layer until each tree has one."""
    layers = [nodes]
    while len(layers) == 1 or largest > 1:
        tops = _in_blocks(layers[-1]).mapInArrow(_topped, "tree bigint, place bigint, digest string, n bigint")
        layers.append(tables.keep(tops.withColumn("n", F.ceil(F.col("n") / BLOCK))))
        largest = -(-largest // BLOCK)
    return layers


def _descended(tables: Scratch, layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the first layer, from those of the last."""
    return reduce(lambda above, nodes: tables.keep(_in_blocks(nodes, above).mapInArrow(_pathed, _PATHS)), reversed(layers), paths)


def merkle_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    group_col: str = "source",
    id_col: str = "doc_id",
    now: dict[str, Column] | None = None,
    with_proof: bool = False,
) -> DataFrame:
    """Digests and proof of every row, and whether the row as it is now still belongs to the root.

    A leaf is the digest of the given columns. `now` says what columns hold by now, where
    that may differ. Returns per row the id, `leaf`, `subroot`, `root`, `proof_sha256` (of
    the siblings on the way up), `folded_root` (from the row as it is now and those
    siblings) and `verified` (whether it is the root); `with_proof` adds `proof`, the
    siblings of each level.

    Groups come in order of their UTF-8 bytes, the null group first. Ids are whole numbers,
    null first; rows with equal ids follow their leaves' order, so equal tables give equal
    roots whatever the order of their rows. Nulls and empty texts have leaves of their own.
    An empty table gives no rows; other columns are ignored.
    """

    def leaf(values: dict[str, Column]) -> Column:
        return F.sha2(F.concat(*[field_text(values.get(c, F.col(c))) for c in columns]), 256)

    spark = rows.sparkSession
    schema = "id bigint, leaf string, subroot string, proof_sha256 string, folded_root string" + ", proof array<string>" * with_proof
    with scratch(spark, "manifest") as tables:
        leaves = tables.keep(rows.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(group_col).alias("group"), leaf({}).alias("digest"), leaf(now or {}).alias("now")
        ))
        order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("now")]
        leaves = with_surrogate_key(leaves, "row", order)
        trees = leaves.groupBy("group").agg(F.min("row").alias("tree"), F.count("*").alias("n")).withColumnRenamed("group", "of")
        trees = tables.keep(trees)
        count, largest = trees.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
        leaves = leaves.join(trees, F.col("group").eqNullSafe(F.col("of")))
        leaves = leaves.select("tree", (F.col("row") - F.col("tree")).alias("place"), "digest", "n", "id", "now")

        layers = _climbed(tables, leaves, largest)
        subroots = with_surrogate_key(layers[-1].select(F.col("tree").alias("of"), "digest"), "place", [F.col("of")])
        subroots = tables.keep(subroots.select("of", F.lit(0).cast("bigint").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.lit(count).alias("n")))
        top = _climbed(tables, subroots.drop("of"), count)
        root = top[-1].first()
        whole = spark.createDataFrame([(0, 0, None, [])] * bool(count), _PATHS)
        paths = _descended(tables, top[:-1], whole).select("place", "path")
        paths = subroots.join(paths, "place").select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "path")
        paths = _descended(tables, layers[1:-1], paths)
        found = _in_blocks(leaves, paths).mapInArrow(partial(_folded, with_proof), schema)
        root = F.lit(root["digest"] if root else None)
        return materialise(found.select(
            F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
            (F.col("folded_root") == root).alias("verified"), *["proof"] * with_proof,
        ))
