"""The chain of corpus operators over a whole folder of tables."""

import os
import random

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_near_copies


def test_stages_keep_clean_documents_and_end_in_token_ids(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    result = corpus_pipeline.run(spark, sf0001)
    kept, total = result.count(), docs.count()
    assert {"doc_id", "n_tokens", "token_ids"} <= set(result.columns)
    assert 0.6 * total < kept < total
    assert result.select("doc_id").distinct().count() == kept


def test_stages_judge_rows_of_repeated_and_missing_ids_each(spark, tmp_path):
    rnd = random.Random(3)
    # Invented texts; the benchmark item stands in two documents.
    texts = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(80)) for _ in range(6)]
    item = " ".join(f"b{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[3]), (3, texts[3]), (3, texts[3]), (4, None), (5, "")]
    rows += [(None, f"{texts[4]} {item}"), (1, f"{item} {texts[5]}")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = drop_near_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    left = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (4, None), *rows[-2:]]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(left, key=repr)
    clean = drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=repr) == sorted(left[:-2], key=repr)
    for stage in (drop_near_copies, drop_benchmark_leaks):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
