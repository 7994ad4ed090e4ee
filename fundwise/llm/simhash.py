"""Near-duplicate documents by 64-bit SimHash and multi-index hashing.

A fingerprint has a bit set where more than half of the document's shingle hashes
have it. Two fingerprints link when they differ in few bits. Comparing all pairs is
avoided by tables: the fingerprint is cut into three segments, and each table is
keyed by two of them. Two fingerprints that differ in at most three bits differ, for
some choice of the two key segments, in at most one bit of each. So every
fingerprint is filed under its own key and under the keys one bit away (a small
Hamming ball), and whatever meets under a key is compared on all 64 bits.

The ball can be halved: of two fingerprints that differ in one key bit, one has the
bit set, so only set bits are cleared in the first key segment and only clear bits
set in the second. If the difference is one bit in each segment, two of the three
differing bits have the same direction, and the table keyed by those two brings the
pair together.

All fingerprints under one key agree in 42 bits but for one flip, so groups stay
small however many near copies there are; equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import connected_components, materialise

MAX_BITS = 3
SEED = 42
# Bits of each segment of the fingerprint, lowest first.
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text.

    Words are runs without ASCII white space, with A-Z lower-cased; a text of fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[k:] for k in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8", count=n)
    set_bits = np.zeros((8, 8), dtype=np.int64)
    for start in range(0, n, 100_000):
        places = hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
        counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
        set_bits += counts @ _BYTE_BITS
    return int.from_bytes(np.packbits(set_bits.ravel() * 2 > n).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return run


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under its own key and the keys one bit away, in each table."""
    for batch in batches:
        prints = np.asarray(batch.column(0)).view(np.uint64)
        for table, free in enumerate(SEGMENTS):
            clear, fill = (s for s in SEGMENTS if s is not free)
            mask = np.uint64(sum(1 << b for b in free))
            own = (prints & ~mask) | np.uint64((table + 1) << free[0])
            keys, values = [own], [prints]
            for bits, wanted in ((clear, 1), (fill, 0)):
                for bit in bits:
                    rows = (prints >> np.uint64(bit)) & np.uint64(1) == wanted
                    keys.append(own[rows] ^ np.uint64(1 << bit))
                    values.append(prints[rows])
            columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, values)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "fingerprint"])


def _spanning(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key just as all their close pairs would."""
    prints = np.unique(prints)
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(1, len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= max_bits):
            a, b = top(i), top(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((prints[j], prints[i]))
    return links


def _linked(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last key of a batch waits for the next batch."""
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        seen: set[tuple[int, int]] = set()

        def close(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            found = []
            same = keys[1:] == keys[:-1]
            # Keys with two rows are by far the most common, and are compared at once.
            edges = np.flatnonzero(np.diff(np.r_[False, same, False].astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
            pairs = starts[ends - starts == 1]
            near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits
            found += [(min(p), max(p)) for p in zip(prints[pairs[near]], prints[pairs[near] + 1]) if p[0] != p[1]]
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += _spanning(prints[start : end + 1], max_bits)
            new = [p for p in dict.fromkeys(found) if p not in seen]
            if len(seen) < 1_000_000:
                seen.update(new)
            a = np.array(new, dtype=np.uint64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(a[:, k].copy().view(np.int64)) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.r_[keys, np.asarray(batch.column(0))]
            prints = np.r_[prints, np.asarray(batch.column(1)).view(np.uint64)]
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield close(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield close(keys, prints)

    return run


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id reachable through links of at most `max_bits`
    (0 to 3) differing bits. Null and empty texts have fingerprint 0 and link like any
    other; equal ids keep their own rows; a null id is never a component's smallest id
    unless it has no other. Other columns of `docs` are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = materialise(rows.mapInArrow(_fingerprints(shingle), f"id {kind}, fingerprint bigint"))
    first = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    if max_bits:
        filed = first.select("fingerprint").mapInArrow(_filed, "key bigint, fingerprint bigint")
        filed = filed.repartition("key").sortWithinPartitions("key")
        links = filed.mapInArrow(_linked(max_bits), "a bigint, b bigint")
        groups = connected_components(links).withColumnRenamed("node", "fingerprint")
        first = first.join(groups, "fingerprint", "left")
        smallest = first.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
        first = first.join(smallest, "component", "left").select("fingerprint", F.coalesce("least", "first").alias("first"))
    return prints.join(first, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"),
    )
