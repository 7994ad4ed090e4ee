"""From raw documents to token ids: the corpus operators in one chain.

Each stage takes all documents that the one before kept and returns what it keeps, with
the columns of `documents`; the last returns token ids. `run` writes every stage to the
shared checkpoint folder and reads it back, so a later stage never repeats an earlier one.

Documents are told apart by id and text: equal rows are copies, while different texts of one
id, or without an id, are judged each. Null and empty texts are near copies of each other.
Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwise import config
from fundwise.llm.bpe import bpe_encode
from fundwise.llm.decontamination import find_benchmark_items
from fundwise.llm.pii import redact_personal_data
from fundwise.llm.queries import TOXIC_FROM, training_labels, vocabulary_path
from fundwise.llm.simhash import simhash_groups
from fundwise.llm.toxicity import fit_toxicity, without_toxic
from fundwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return without_toxic(docs, fit_toxicity(docs, training_labels(spark, data_dir)), TOXIC_FROM)


ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own, where ids may be missing or repeated."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest id, a null id first."""
    rows = _by_row(docs)
    groups = simhash_groups(rows, id_col=ROW, shingle=3, max_bits=3)
    first = groups.where(F.col(ROW) == F.col("component_id")).select(ROW).distinct()
    return rows.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _by_row(docs)
    leaks = find_benchmark_items(rows, read_table(spark, data_dir, "benchmark"), id_col=ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe_encode(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs, folder = read_table(spark, data_dir, "documents"), config.scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
