"""Toxicity scores from a weighted grammar over clauses.

Two things are learned from labelled texts: a lexicon of insults, as beginnings of words
(so that inflected forms count), and the weight of each grammar feature. Scoring looks
for lexicon entries first; only clauses that hold one are read word by word.

The grammar is a composition of five small transducers, for insults, threats, targets
(you, they), negation and reported speech. Each turns a class of words into a state of
its own; together they map a clause to features such as "an insult, aimed at someone, in
reported speech". A text's score is a logistic function of the features of its clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import scratch

# Labelled texts that are used at most (in expectation), whatever the size of the corpus.
TRAINING_TEXTS = 20_000
LEXICON_SIZE = 2_000
STEM = range(4, 9)  # letters of a word's beginning that can be an entry
THREATS = "kill hurt destroy beat burn hang shoot stab töte tuer matar tuerai".split()
TARGETS = "you your yours they them he she him her du dich dir euch ihr tu toi vous te ti usted vosotros".split()
NEGATIONS = "not no never nobody none isn't aren't don't nicht kein keine nie ne pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote writes claimed called quoted asked sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
FEATURES = ("insult", "more_insults", "threat", "at_target", "negated", "reported")

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")


def _transducers() -> list[dict[tuple[int, str], int]]:
    """Moves (state, word class) -> state of the five machines; without a move the state stays.

    State 1 of the first three means "seen". Negation holds for the three words after it,
    reported speech from the reporting word to the end of the clause.
    """
    negation = {(s, "word"): s - 1 for s in (1, 2, 3)} | {(s, "negation"): 3 for s in range(4)}
    seen = lambda name: {(0, name): 1}
    return [seen("insult"), seen("threat"), seen("target"), negation, seen("report")]


def _composed() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], tuple[str, ...]]]:
    """The product machine: (states, class) -> (states, features put out), for all states in reach."""
    machines, moves, open_states = _transducers(), {}, [(0,) * 5]
    while open_states:
        states = open_states.pop()
        for kind in ("word", "insult", "threat", "target", "negation", "report"):
            steps = [(kind, "word") if kind in ("insult", "threat", "target", "report") else (kind,)] * 5
            after = tuple(next((m[s, k] for k in step if (s, k) in m), s) for m, s, step in zip(machines, states, steps))
            out = []
            if kind in ("insult", "threat"):
                out = [kind] + ["negated"] * (states[3] > 0) + ["reported"] * (states[4] > 0)
            if (after[0] or after[1]) and after[2] and not ((states[0] or states[1]) and states[2]):
                out.append("at_target")
            moves[states, kind] = after, tuple(out)
            if (after, "word") not in moves and after not in open_states:
                open_states.append(after)
    return moves


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights, and a weight for every grammar feature."""

    lexicon: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0] * len(FEATURES))
    bias: float = -3.0

    def __post_init__(self):
        self.moves = _composed()
        self.classes = {w: k for k, words in zip(("threat", "target", "negation", "report"), (THREATS, TARGETS, NEGATIONS, REPORTS)) for w in words}
        self.finder = ahocorasick.Automaton()
        for entry in [*self.lexicon, *THREATS]:
            self.finder.add_word(entry, len(entry))
        self.finder.make_automaton()

    def __reduce__(self):
        return ToxicityModel, (self.lexicon, self.weights, self.bias)

    def entry(self, word: str) -> str | None:
        return next((word[:n] for n in STEM if word[:n] in self.lexicon), None)

    def features(self, text: str | None) -> np.ndarray:
        """Summed features of the clauses, each on a log scale."""
        found, text, done = dict.fromkeys(FEATURES, 0.0), (text or "").lower(), 0
        for end, size in self.finder.iter(text) if text else ():
            start = end - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            first = max((text.rfind(c, done, start) + 1 for c in ".!?;\n"), default=0)
            stop = _CLAUSE_END.search(text, end)
            done = stop.end() if stop else len(text)
            states = (0,) * 5
            for word in _WORD.findall(text, max(first, 0), done):
                entry = self.entry(word)
                kind = "insult" if entry else self.classes.get(word, "word")
                states, out = self.moves[states, kind]
                for name in out:
                    found[name] += self.lexicon[entry] if name == "insult" else 1.0
        found["more_insults"] = math.log1p(found["insult"])
        found["insult"] = min(1.0, found["insult"])
        return np.array([found[f] if f in ("insult", "more_insults") else math.log1p(found[f]) for f in FEATURES])

    def score(self, text: str | None) -> float:
        """Probability-like score from 0 to 1."""
        return float(1 / (1 + np.exp(-(self.features(text) @ np.array(self.weights) + self.bias))))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, and the smallest hash of its long ones.

    Long words are mostly rare, so texts that share the smallest hash are near copies.
    """
    for batch in batches:
        words = [sorted(set(_WORD.findall((t.as_py() or "").lower()))) for t in batch.column(0)]
        least = [min(map(xxhash.xxh64_intdigest, [x for x in w if len(x) > 7] or [" ".join(w)])) >> 1 for w in words]
        yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), batch.column(1), pa.array(words, pa.list_(pa.string()))], ["least", "toxic", "words"])


def _learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Beginnings of words that are common in toxic texts and almost absent from others."""
    sets = training.select("text", "toxic").mapInArrow(_word_sets, "least bigint, toxic int, words array<string>")
    sets = sets.dropDuplicates(["least", "toxic"])
    sizes = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    sizes_of_stems = F.array(*map(F.lit, STEM))
    stems = words.select("t", "c", F.explode(F.transform(sizes_of_stems, lambda n: F.substring("word", F.lit(1), n))).alias("entry"))
    counts = stems.where(F.length("entry") >= STEM[0]).groupBy("entry").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    enough = max(5, toxic // 100)
    best = counts.where((F.col("t") >= enough) & (odds > math.log(40))).orderBy(F.desc("t"), "entry").limit(LEXICON_SIZE).collect()
    lexicon: dict[str, float] = {}
    for entry in sorted((r["entry"] for r in best), key=lambda e: (len(e), e)):
        if not any(entry[:n] in lexicon for n in range(1, len(entry))):
            lexicon[entry] = 1.0
    return lexicon


def _feature_rows(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [model.features(t.as_py()).tolist() for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn lexicon and weights from labelled texts.

    At most about TRAINING_TEXTS labelled ids are used, chosen by a hash of the id. Null
    labels are left out; an id with several labels counts with each. Without any toxic text
    the lexicon is empty and all texts score low.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    share = min(1.0, TRAINING_TEXTS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with scratch(docs.sparkSession, "toxicity") as tables:
        # The sample has a fixed size, so its ids can go to every executor.
        training = tables.keep(texts.join(F.broadcast(chosen), "id").select("text", "toxic"))
        model = ToxicityModel(_learn_lexicon(training))
        rows = training.mapInArrow(partial(_feature_rows, model), "toxic int, features array<double>").collect()
    if not model.lexicon or not rows:
        return model
    x = np.array([[*r["features"], 1.0] for r in rows])
    y, weights = np.array([r["toxic"] for r in rows], dtype=float), np.zeros(len(FEATURES) + 1)
    for _ in range(25):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.5 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights)), slope)
    return ToxicityModel(model.lexicon, weights[:-1].tolist(), float(weights[-1]))


def _scores(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: one row per input row with the id and `score`, from 0 to 1.

    Null and empty texts get the score of a text without any match. Repeated rows stay;
    other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_scores, model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns; null texts stay."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return docs.where(scored(F.col(text_col)) < threshold)
