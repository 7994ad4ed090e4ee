"""Bucketed project table: upserts rewrite only the buckets they touch."""

import glob
import os
import time

import pandas as pd
from pyspark.sql import functions as F

from fundwise import config
from fundwise.plans.ingest import ingest, ingest_buckets, key_bucket
from fundwise.plans.runs import PROJECTS, bucket_projects
from fundwise.storage import Warehouse, read_buckets


def test_bucketed_upsert_matches_full_rewrite(spark, sf0001):
    base_path = os.path.join(sf0001, "project_base.parquet")
    pages = spark.read.parquet(os.path.join(sf0001, "pa_pages.parquet"))
    wh = Warehouse(spark, config.scratch_path(spark, "buckets"))
    staging = wh.stage()
    staging.add(PROJECTS, base_path)
    staging.publish()
    bucket_projects(wh, 128)
    assert wh.read(PROJECTS).count() == spark.read.parquet(base_path).count()

    # A batch of one page touches few buckets; the others keep their folders.
    one = pages.where(F.col("page_id") == pages.agg(F.min("page_id")).first()[0])
    before = dict(wh.entry(PROJECTS)["parts"])
    staging = wh.stage()
    result = ingest_buckets(spark, one, staging, PROJECTS, wh.entry(PROJECTS))
    staging.publish()
    after = wh.entry(PROJECTS)["parts"]
    kept = {b for b in before if after.get(b) == before[b]}
    written = set(after) - kept
    assert result.projects_stored == wh.read(PROJECTS).count()
    assert written and kept and len(written) < len(after)

    # Every row sits in the bucket its key hashes to.
    placed = wh.read(PROJECTS).select(
        key_bucket(128).alias("b"),
        F.regexp_extract(F.input_file_name(), r"key_bucket=(\d+)", 1).cast("int").alias("folder"),
    )
    assert placed.where(F.col("b") != F.col("folder")).count() == 0

    # Applying all pages on top equals the plain upsert of the same history.
    staging = wh.stage()
    ingest_buckets(spark, pages, staging, PROJECTS, wh.entry(PROJECTS))
    staging.publish()
    out = config.scratch_path(spark, "plain")
    ingest(spark, pages, spark.read.parquet(base_path), out)
    a, b = wh.read(PROJECTS), spark.read.parquet(out)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_buckets_are_written_as_rows_come(spark):
    """A task that first sorted its rows would open no file before it has read the last one."""
    staging = Warehouse(spark, config.scratch_path(spark, "buckets-open")).stage()
    folder = staging.folder("t").removeprefix("file:")

    def rows(batches):
        for _ in batches:
            for _ in range(2):  # the end of a frame may stay in a buffer until the next one
                yield pd.DataFrame({"n": range(50_000), "key_bucket": [i % 4 for i in range(50_000)], "opened": False})
            end = time.monotonic() + 20
            while not (opened := glob.glob(f"{folder}/_temporary/**/key_bucket=*", recursive=True)) and time.monotonic() < end:
                time.sleep(0.1)
            yield pd.DataFrame({"n": [50_000], "key_bucket": [0], "opened": [bool(opened)]})

    table = spark.range(1, numPartitions=1).mapInPandas(rows, "n long, key_bucket int, opened boolean")
    entry = staging.write_buckets("t", table, 4)
    assert entry["rows"] == {"0": 25_001, "1": 25_000, "2": 25_000, "3": 25_000}
    assert read_buckets(spark, entry).where("opened").count() == 1
