"""The corpus operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwise import config
from fundwise.llm.bpe import bpe_encode
from fundwise.llm.decontamination import find_benchmark_items
from fundwise.llm.embedding_dedup import near_duplicate_vectors
from fundwise.llm.licenses import scan_licenses
from fundwise.llm.merkle import merkle_manifest
from fundwise.llm.pii import BASE_KINDS, find_personal_data
from fundwise.llm.simhash import simhash_groups
from fundwise.llm.substring_dedup import remove_repeated_passages
from fundwise.llm.token_store import read_token_store, write_token_store
from fundwise.llm.top_matches import top_matches
from fundwise.llm.toxicity import fit_toxicity, score_toxicity
from fundwise.llm.url_filter import filter_urls, page_links
from fundwise.llm.vector_codes import compress_vectors
from fundwise.sources.tables import read_table


def vocabulary_path() -> str:
    """The vocabulary that the queries use, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    return bpe_encode(docs, vocabulary_path(), with_ids=False, with_digests=True)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a seekable store, and read it back."""
    folder = config.scratch_path(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), folder, vocabulary_path())
    return read_token_store(spark, folder, with_ids=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and the places of all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint) as n_{k}") for k in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL_RULES and by the redirects and canonical links of the pages."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, page_links(pages))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps after passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)


TOXIC_FROM = 0.7


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that may be learned from: those of two thirds of the ids."""
    return read_table(spark, data_dir, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 bytes, with its error, that of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked after the line breaks of about half of them were removed."""
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], now={"text": text})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches, by whole-number inner product, of every fiftieth vector among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return top_matches(rows, rows.where("vec_id % 50 = 0"), k=5)
