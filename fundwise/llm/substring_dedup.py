"""Removal of word sequences that an earlier document already has, by recompression.

Recompression gives names to neighbouring symbols in rounds. In the first, every word falls
on the left or right side of a partition, and a left word followed by a right one becomes
one symbol. The second names runs of three symbols. Names are hashes of what they stand
for, so all documents share them without any exchange. Since a merge depends on the two
words alone, equal passages get equal symbols inside, and only their first and last word
depend on what stands around them. (A repeated word never merges with itself.)

The last symbol of all would stand for a whole text. It is taken first, as a digest: a text
that an earlier document has word for word loses all its windows at once, and only the
other texts go through the rounds.

Each window of 13 words is filed under the smallest name among the runs within its middle
eleven words, so equal windows are always filed under the same name. Names found in a
single document, by far the most, rule their windows out. The other windows are compared
word by word, through hashes of 96 bits: shared names only propose, whole windows decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwise.operators.graph import materialise, scratch

WINDOW = 13
SAMPLED = 0.02  # share of the texts in which frequent passages are looked for
_EDGE = 1  # words at each end of a window whose symbols can depend on what stands outside
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
_HALF = np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _ODD[3]
    return values ^ (values >> _HALF)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _merged(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round: name every left symbol and the right symbol after it as one; also how many each name holds."""
    left = (_mixed(symbols) & np.uint64(1)).astype(bool)
    pairs = np.flatnonzero(left[:-1] & ~left[1:])
    symbols, sizes = symbols.copy(), np.ones(len(symbols), dtype=np.int64)
    symbols[pairs] = _mixed(symbols[pairs] * _ODD[0] + symbols[pairs + 1] * _ODD[1])
    sizes[pairs] = 2
    kept = np.ones(len(symbols), dtype=bool)
    kept[pairs + 1] = False
    return symbols[kept], sizes[kept]


def window_symbols(hashes: np.ndarray) -> np.ndarray:
    """For every window of a document, the name that it is filed under."""
    symbols, sizes = _merged(hashes)
    # The second round names every run of three neighbouring symbols.
    names = _mixed(symbols[:-2] * _ODD[0] + symbols[1:-1] * _ODD[1] + symbols[2:] * _ODD[2])
    at = np.repeat(np.arange(len(symbols)), sizes)
    count = len(hashes) - WINDOW + 1
    low, high = at[_EDGE : _EDGE + count], at[WINDOW - 1 - _EDGE : WINDOW - 1 - _EDGE + count] - 1
    # Smallest name from low up to high - 1, from minima over 1, 2, 4 and 8 neighbours.
    minima = [names]
    for step in (1, 2, 4):
        longer = minima[-1].copy()
        longer[:-step] = np.minimum(longer[:-step], longer[step:])
        minima.append(longer)
    reach = high - low
    level = (reach >= 2).astype(np.int64) + (reach >= 4) + (reach >= 8)
    table = np.stack(minima)
    return np.minimum(table[level, low], table[level, high - (1 << level)])


def window_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window: 64 and 32 bits."""
    count = len(hashes) - WINDOW + 1
    one, two = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for k in range(WINDOW):
        one = one * _ODD[0] + hashes[k : k + count]
        two = two * _ODD[2] + hashes[k : k + count]
    return _mixed(one), (_mixed(two) >> _HALF).astype(np.uint32)


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split()


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for start in range(0, len(texts), 200):
            ids, names = [], []
            for doc, text in zip(batch.column(0).slice(start, 200).to_pylist(), texts.slice(start, 200)):
                words = _words(text)
                if len(words) >= WINDOW:
                    names.append(np.unique(window_symbols(_word_hashes(words))))
                    ids.append(np.full(len(names[-1]), doc, dtype=np.int64))
            if ids:
                columns = [pa.array(np.concatenate(ids)), pa.array(np.concatenate(names).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "symbol"])


def _proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for start in range(0, len(texts), 200):
            out = []
            rows = zip(*(c.slice(start, 200) for c in (batch.column(0), texts, batch.column(2))))
            for doc, text, symbols in rows:
                hashes = _word_hashes(_words(text))
                if len(hashes) < WINDOW:  # another row of the same id has the symbols
                    continue
                shared = np.isin(window_symbols(hashes), np.asarray(symbols.values).view(np.uint64))
                one, two = (h[shared] for h in window_hashes(hashes))
                one, first = np.unique(one, return_index=True)
                out.append((np.full(len(one), doc.as_py(), dtype=np.int64), one.view(np.int64), two[first].view(np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "window", "rest"])


def _cut(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for start in range(0, len(texts), 200):
                out = []
                for text, windows, copied in zip(*(c.slice(start, 200) for c in (texts, batch.column(2), batch.column(3)))):
                    words, removed = _words(text), 0
                    total = len(words)
                    if copied.as_py() and total >= WINDOW:
                        words, removed = [], total
                    elif windows.is_valid and total >= WINDOW:
                        found = np.isin(window_hashes(_word_hashes(words))[0], np.asarray(windows.values).view(np.uint64))
                        edges = np.zeros(total + 1, dtype=np.int64)
                        edges[: len(found)] += found
                        edges[WINDOW : WINDOW + len(found)] -= found
                        covered = np.cumsum(edges[:-1]) > 0
                        words, removed = [w for w, c in zip(words, covered.tolist()) if not c], int(covered.sum())
                    kept = b" ".join(words)
                    out.append((total, removed, sha256(kept).hexdigest(), kept.decode("utf-8") if with_text else None))
                columns = dict(zip(("n_words", "n_removed", "kept_sha256", "text"), map(list, zip(*out))))
                if not with_text:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(start, 200)} | columns)

    return run


def _frequent(sample: DataFrame, what: list[str]) -> DataFrame:
    """Values of `what` that take more than a thousandth of a sample's rows each: fewer than a thousand."""
    counts = sample.groupBy(*what).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") > F.greatest(F.lit(sample.count() // 1000), F.lit(20))).select(*what, F.lit(True).alias("frequent"))


def _met(found: DataFrame, what: list[str], frequent: DataFrame, condition: str) -> DataFrame:
    """Rows of `found` (an id and the columns `what`) that meet a condition on `first`, the
    smallest id that has their `what`, and `alone`, whether no other row has it.

    Rows meet in a single shuffle. Those of frequent values are dealt over many tasks; they
    all stay, and `first` is the smallest id of one part until `_later` takes all parts.
    """
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("id"), F.lit(512))).otherwise(0)
    found = found.join(F.broadcast(frequent), what, "left").withColumn("part", part)
    near = Window.partitionBy(*what, "part").orderBy("id")
    found = found.withColumns({
        "first": F.first("id").over(near.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "alone": F.lag("id").over(near).isNull() & F.lead("id").over(near).isNull(),
    })
    return found.where(f"frequent or {condition}").select("id", *what, "first", "frequent")


def _later(met: DataFrame, what: list[str]) -> DataFrame:
    """Rows of `_met` whose `what` a smaller id has too."""
    whole = met.where("frequent").groupBy(*what).agg(F.min("first").alias("smallest"))
    return met.join(F.broadcast(whole), what, "left").where("id > coalesce(smallest, first)").select("id", *what)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Remove every word covered by a window of 13 words that also starts in a document of smaller id.

    Words are runs without ASCII white space and stay unchanged. Returns one row per input
    row: the id, `n_words`, `n_removed`, `kept_sha256` of the kept words joined by a space,
    and with `with_text` these words as `text`. Null, empty and short texts lose nothing.
    Ids are integers; rows with equal ids don't remove words from each other, and rows with
    a null id neither lose words nor take any. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    named, whole = rows.where("id is not null"), F.md5(F.col("text").cast("binary"))
    with scratch(docs.sparkSession, "passages") as tables:
        texts = named.where("text is not null").withColumn("whole", whole)
        some = texts.sample(SAMPLED, seed=1)

        def later(found: DataFrame, sample: DataFrame, what: list[str]) -> DataFrame:
            few = tables.keep(sample)
            met = tables.keep(_met(found, what, _frequent(few, what), "id > first"))
            result = tables.keep(_later(met, what))
            tables.drop(few, met)
            return result

        copies = later(texts.select("id", "whole"), some.select("id", "whole"), ["whole"])
        others = texts.join(copies, ["id", "whole"], "left_anti").select("id", "text")

        def filed(rows: DataFrame) -> DataFrame:
            return rows.mapInArrow(_filed, "id bigint, symbol bigint")

        few = tables.keep(filed(some.select("id", "text")))
        shared = tables.keep(_met(filed(others), ["symbol"], _frequent(few, ["symbol"]), "not alone"))
        symbols = shared.groupBy("id").agg(F.collect_list("symbol").alias("symbols"))
        # Each step writes its rows and lets go of what it read, which keeps the disk free.
        likely = tables.keep(texts.join(symbols, "id").select("id", "text", "symbols").mapInArrow(_proposed, "id bigint, window bigint, rest int"))
        tables.drop(few, shared)
        repeated = later(likely, likely.sample(SAMPLED, seed=1), ["window", "rest"]).drop("rest")
        tables.drop(likely)
        known = repeated.unionByName(copies, allowMissingColumns=True).groupBy("id").agg(
            F.collect_set("window").alias("windows"), F.collect_set("whole").alias("wholes")
        )
        copied = F.coalesce(F.array_contains("wholes", whole), F.lit(False))
        schema = "id bigint, n_words bigint, n_removed bigint, kept_sha256 string" + ", text string" * with_text
        result = rows.join(known, "id", "left").select("id", "text", "windows", copied).mapInArrow(_cut(with_text), schema)
        return materialise(result).withColumnRenamed("id", id_col)
