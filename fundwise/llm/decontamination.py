"""Documents that hold benchmark items, literally or reworded, by latent semantic retrieval.

Benchmark items are cut into passages, and passages become TF-IDF vectors with word
frequencies of the whole corpus. A randomised SVD, whose matrix products run as Spark
jobs over the passages, gives a latent space; what it lacks of the passages is added, so
products with a passage are exact. Every window of every document is projected into that
space and compared with all passages. Close ones are only candidates: the longest common
subsequence of words must cover most of the passage within a stretch of about its length.
Where the benchmark names an item's answer, half of the passage counts as a paraphrase if
the answer stands beside it. A window is long enough
for a whole passage at any place, counts a repeated word once, and is a candidate as soon as
it could hold the least share of words that is accepted, even if those are the most common.

The passages are handled in blocks of fixed size, which bounds all that is sent to the
executors, however many and long the items are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import materialise

BLOCK = 512  # passages searched in one pass over the documents
RANK = 128
STEP = 32  # words from one window to the next
STEPS = 3  # per window, which so holds LONGEST words from any place in its first step
SCANNED = 256 * STEP  # words projected at once
SUMMED = 256  # rows of a matrix product that are summed together
LONGEST = 60  # words of a passage; longer items are cut
SHORT = 12  # shorter passages must stand in a text word for word
DISTINCT = 4  # different words of a passage, at least; fewer mark no text
COPIED, REWORDED, ANSWERED = 0.8, 0.5, 0.8  # common share of passage, of passage with answer, of answer

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | bytes | None) -> list[bytes]:
    """Words of a text without ASCII punctuation, with A-Z lower-cased."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_PLAIN).split()


def common_length(one: list[bytes], two: list[bytes]) -> int:
    """Length of the longest common subsequence of words, with one bit per word of `one`."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(one)) - 1
    for word in two:
        if met := row & places.get(word, 0):
            row = (row + met | row - met) & full
    return len(one) - row.bit_count()


def copied_share(passage: list[bytes], region: list[bytes], least: float) -> float:
    """Largest share of the passage that a stretch of half its length more has in common with
    it; 0 if the whole region has less than `least`. A short passage counts as a whole only."""
    if common_length(passage, region) < least * len(passage):
        return 0.0
    if len(passage) < SHORT:
        return float(any(region[k : k + len(passage)] == passage for k in range(len(region))))
    size, step = len(passage) * 3 // 2 + 4, len(passage) // 4 + 1
    starts = range(0, max(1, len(region) - size + step), step)
    return max(common_length(passage, region[k : k + size]) for k in starts) / len(passage)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of at most LONGEST words; an item's parts are about equally long."""
    for batch in batches:
        for item, text, answer in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words, ending = plain_words(text), plain_words(answer)
            size = -(-len(words) // max(1, -(-len(words) // LONGEST)))
            parts = [words[k : k + size] for k in range(0, len(words), size)] if words else []
            parts = [p for p in parts if len(set(p)) >= DISTINCT]
            columns = [pa.array([item.as_py()] * len(parts), batch.schema.field(0).type)]
            columns += [pa.array(c, pa.list_(pa.binary())) for c in (parts, [ending] * len(parts))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "words", "answer"])


def _frequencies(words: set[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(words.intersection(plain_words(text.as_py())))
                counts[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return run


def randomised_svd(rows: DataFrame, width: int, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (width x rank) of a sparse matrix.

    `rows` has `places array<int>` and `weights array<double>`, one matrix row each. The
    products with the matrix are summed within each task and then over tasks.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, rank)))[0]

    def products(basis: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for places, weights in zip(batch.column(0), batch.column(1)):
                    places, weights = np.asarray(places.values), np.asarray(weights.values)
                    np.add.at(total, places, np.outer(weights, weights @ basis[places]))
            yield blocks(total)

        return run

    def blocks(total: np.ndarray) -> pa.RecordBatch:
        parts = [total[k : k + SUMMED].tobytes() for k in range(0, width, SUMMED)]
        return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_py())
        parts = [pa.array(sums, pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(parts, ["block", "part"])

    for _ in range(rounds):
        # Whole blocks of the product travel as one value each, so the driver gets few rows.
        parts = rows.select("places", "weights").mapInArrow(products(basis), "block int, part binary")
        found = parts.repartition("block").mapInArrow(summed, "block int, part binary").collect()
        total = b"".join(bytes(r["part"]) for r in sorted(found, key=lambda r: r["block"]))
        basis = np.linalg.qr(np.frombuffer(total).reshape(width, rank))[0]
    return basis


class _Retrieval:
    """What the executors need to search documents for one block of passages."""

    def __init__(self, items: list, passages: list, places: dict[bytes, int], weights: np.ndarray, basis: np.ndarray, vectors: np.ndarray):
        self.items, self.passages, self.places = items, passages, places
        self.space = np.vstack([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
        self.queries = (vectors @ basis).astype(np.float32)
        # The least product of a window that holds the share of words that is accepted.
        self.shares = [REWORDED if answer else COPIED for _, answer in passages]
        values = [np.sort([weights[places[w]] ** 2 for w in words]) for words, _ in passages]
        self.least = np.array([v[: int(np.ceil(s * len(v)))].sum() * 0.999 for s, v in zip(self.shares, values)], np.float32)

    def _windows(self, part: np.ndarray) -> np.ndarray:
        """Latent vectors of the windows that start at each step of `part`, every word counted once in each."""
        none, steps = len(self.space) - 1, np.arange(len(part)) // STEP
        order = np.argsort(part, kind="stable")
        gaps = np.full(len(part), STEPS)  # steps since the word was last met
        again = part[order[1:]] == part[order[:-1]]
        gaps[order[1:][again]] = (steps[order[1:]] - steps[order[:-1]])[again]
        count, known = steps[-1] + 1, part != none

        def sums(chosen: np.ndarray) -> np.ndarray:
            """Sum of the vectors of the chosen words in each step."""
            out, chosen = np.zeros((count, self.space.shape[1]), np.float32), np.flatnonzero(chosen & known)
            if len(chosen):
                at = steps[chosen]
                first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                out[at[first]] = np.add.reduceat(self.space[part[chosen]], first, axis=0)
            return out

        # In a window's step k, a word is new if none of the k steps before it has it.
        new = sums(gaps > 0)
        latent = new.copy()
        for k in range(1, min(STEPS, count)):
            new -= sums(gaps == k)
            latent[: count - k] += new[k:]
        return latent

    def search(self, words: list[bytes]) -> dict[int, tuple[float, int]]:
        """Per item of the block: the largest common share and the window's first word."""
        if not words:
            return {}
        places = np.fromiter(map(self.places.get, words, repeat(len(self.space) - 1)), np.int32, len(words))
        found: dict[int, tuple[float, int]] = {}
        for first in range(0, len(words), SCANNED):  # the steps after a part belong to its last windows
            latent = self._windows(places[first : first + SCANNED + (STEPS - 1) * STEP])
            for step, k in zip(*np.nonzero(latent @ self.queries.T >= self.least)):
                start = first + int(step) * STEP
                passage, answer = self.passages[k]
                region = words[max(0, start - STEP) : start + (STEPS + 1) * STEP]
                share = copied_share(passage, region, self.shares[k])
                answered = answer and share >= REWORDED and common_length(answer, region) >= ANSWERED * len(answer)
                if (share >= COPIED or answered) and share > found.get(self.items[k], (0.0, 0))[0]:
                    found[self.items[k]] = share, start
        return found


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Find benchmark items in whole documents.

    Returns one row per document row and item met: the document's id, the item's id,
    `common_share` (of the passage's words that the document has in the same order) and
    `near_word` (the first word of the window). Null and empty texts and items meet
    nothing, nor do rows with a null item id; an empty benchmark gives an empty result.
    Repeated rows are reported each, and an item of several passages at most once for each. Passages of fewer than DISTINCT different words stand in
    any text and are not searched for. `answer_col` names a text with the item's answer, if
    there is one; without it only copies count. Other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col))]
    schema = f"id {kinds[0]}, item {kinds[1]}, common_share double, near_word bigint"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"), answer.cast("string").alias("answer"))
    items = items.where("item is not null and text is not null")
    passages = materialise(items.mapInArrow(_cut, f"item {kinds[1]}, words array<binary>, answer array<binary>"))
    blocks = max(1, -(-passages.count() // BLOCK))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).orderBy("item", "words").collect()
        if rows:
            retrieval = _prepared(texts, rows)
            found = found.union(texts.mapInArrow(_searched(spark.sparkContext.broadcast(retrieval)), schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _prepared(texts: DataFrame, rows: list) -> _Retrieval:
    spark = texts.sparkSession
    passages = [(r["item"], list(map(bytes, r["words"])), list(map(bytes, r["answer"]))) for r in rows]
    places = {w: k for k, w in enumerate(sorted({w for _, words, _ in passages for w in words}))}
    counts = texts.select("text").mapInArrow(_frequencies(set(places)), "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {bytes(r["word"]): r["n"] for r in counts.collect()}
    total = seen.get(b"", 0)
    weights = np.sqrt(np.log((total + 1) / (np.array([seen.get(w, 0) for w in places]) + 1)) + 0.1)
    vectors = np.zeros((len(passages), len(places)))
    for row, (_, words, _) in zip(vectors, passages):
        for word in words:
            row[places[word]] += weights[places[word]]
    sparse = [(np.flatnonzero(v).tolist(), v[np.flatnonzero(v)].tolist()) for v in vectors]
    matrix = spark.createDataFrame(sparse, "places array<int>, weights array<double>")
    basis = randomised_svd(matrix, len(places), min(RANK, *vectors.shape))
    _, sizes, lacking = np.linalg.svd(vectors - vectors @ basis @ basis.T, full_matrices=False)
    basis = np.hstack([basis, lacking[sizes > 1e-6 * np.linalg.norm(vectors)].T])
    return _Retrieval([i for i, _, _ in passages], [p[1:] for p in passages], places, weights, basis, vectors)


def _searched(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retrieval = shared.value
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                out += [(row, item, share, start) for item, (share, start) in retrieval.search(plain_words(text.as_py())).items()]
            if out:
                rows, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], ["id", "item", "common_share", "near_word"])

    return run
