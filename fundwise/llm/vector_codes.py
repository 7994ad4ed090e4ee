"""Short codes for embedding vectors: product quantisation with ball k-means.

Vectors of whole numbers are cut into equal parts, and each part is replaced by the index
of the nearest entry in the codebook of its position. Codebooks are refined by rounds of
k-means that skip most distances. An entry and the parts assigned to it form a ball, whose
radius tells which other entries can be nearer to any of them at all. Parts in the stable
core, nearer to their entry than half the way to the next one, keep it without a
comparison; further out, the distance to the own entry puts a part in a ring, and only the
entries that its ring can reach are compared. The result is exactly that of full k-means.

Spark assigns all vectors in each round. Only the codebooks and sums of their size, which
the parameters fix, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import materialise, scratch
from fundwise.llm.vectors import is_sound, whole_vector


def nearest_entries(points: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every point (ties to the smaller) and the squared distance.

    `own` holds the entry that each point had before; any is right, a near one saves work.
    """
    best = ((points - entries[own]) ** 2).sum(axis=1)
    nearest, reach = own.copy(), 4 * best
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    np.fill_diagonal(between, -1)  # an entry comes first in its own order
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, reach)
    neighbours = (between <= radius[:, None]).sum(axis=1)  # of each ball, itself included
    active = np.arange(len(points))
    for place in range(1, int(neighbours.max(initial=0))):
        # Rings: a point goes on as long as the next entry is within twice its distance.
        active = active[between[own[active], place] <= reach[active]]
        if not len(active):
            break
        other = order[own[active], place]
        distance = ((points[active] - entries[other]) ** 2).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (other < nearest[active]))
        best[active[better]], nearest[active[better]] = distance[better], other[better]
    return nearest, best


def _assigned(books: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (rows x positions x width) of a batch, with entry and squared distance of each."""
    parts = np.asarray(batch.column("vector").flatten()).reshape(len(batch), len(books), -1)
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.intp)
    found = [nearest_entries(parts[:, k], books[k], codes[:, k]) for k in range(len(books))]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _coded(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            _, codes, errors = _assigned(books, batch)
            columns = {c: batch.column(c) for c in ("id", "label", "vector")}
            columns["code"] = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_pydict(columns | {"error": pa.array(errors.sum(axis=1))})


def _summed(shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per codebook entry: sums of the components of its parts, and their number behind them."""
    positions, entries, width = shape
    total = np.zeros((positions * entries, width + 1), np.int64)
    for batch in batches:
        parts = np.asarray(batch.column("vector").flatten()).reshape(-1, width)
        codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, positions)
        np.add.at(total, (codes + np.arange(positions) * entries).ravel(), np.c_[parts, np.ones(len(parts), np.int64)])
    used = np.flatnonzero(total[:, -1])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], ["entry", "sums"])


def compress_vectors(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (positions x entries x width) that explain them.

    Components become floor(scale * x). Codebooks start as the parts of the vectors with
    the smallest ids; an entry without parts stays as it is. The DataFrame has a row per
    vector: the id, its label, `code` (an index per part, one byte each) and `error`, the
    squared distance to the vector that the code stands for.

    Vectors that are null, empty or hold null or non-finite components are left out, as are
    those whose length differs from that of the first vector. Repeated rows stay, a null id
    comes first, other columns are ignored; an empty table gives no rows and no entries.
    Raises ValueError if the length isn't a multiple of `parts`, and fails on components
    of 2^24 or more after scaling.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError("a codebook has 1 to 256 entries and a vector at least 1 part")
    spark, value = rows.sparkSession, F.col(vector_col).cast("array<double>")
    rows = rows.where(is_sound(value)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_vector(value, scale).alias("vector"))
    with scratch(spark, "vector-codes") as tables:
        rows = tables.keep(rows)
        first = rows.orderBy(F.col("id").asc_nulls_first(), "vector").limit(entries).select("vector").collect()
        size = len(first[0]["vector"]) if first else parts
        if size % parts:
            raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
        start = np.array([r["vector"] for r in first if len(r["vector"]) == size], np.int64)
        books = start.reshape(-1, parts, size // parts).transpose(1, 0, 2).copy()
        coded = rows.where(F.size("vector") == size).withColumn("code", F.lit(bytes(parts)))
        kinds = dict(rows.dtypes)
        schema = f"id {kinds['id']}, label {kinds['label']}, vector array<bigint>, code binary, error bigint"
        for _ in range(rounds):
            coded = tables.keep(coded.mapInArrow(partial(_coded, books), schema))
            sums = coded.select("vector", "code").mapInArrow(partial(_summed, books.shape), "entry bigint, sums array<bigint>")
            place = F.posexplode("sums").alias("place", "value")
            totals = sums.select("entry", place).groupBy("entry", "place").agg(F.sum("value").alias("value"))
            flat = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
            for row in totals.collect():  # as many values as the codebooks hold
                flat[row["entry"], row["place"]] = row["value"]
            used = flat[:, -1] > 0
            books.reshape(len(flat), size // parts)[used] = flat[used, :-1] // flat[used, -1:]
        result = coded.mapInArrow(partial(_coded, books), schema).select("id", "label", "code", "error")
        return materialise(result).withColumnsRenamed({"id": id_col, "label": label_col}), books


def decode_vectors(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The whole-number vectors that codes (rows x positions) stand for."""
    return books[np.arange(len(books)), codes].reshape(len(codes), -1)
