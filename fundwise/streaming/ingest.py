"""Landed pages as a stream of micro-batches into the project table.

`readStream` picks up page files as they land; `foreachBatch` cleans and checks each
micro-batch, adds its records to the project table as changes (`plans.ingest.ingest_changes`)
and publishes them (with the refreshed facts, if asked for) in one manifest switch. Every
record is kept with its page and position, by which readers merge them, so:

* pages can be delivered in any order and split, and late pages count in their place;
* a page or micro-batch that is read again, also under a new checkpoint, changes nothing;
* a batch writes no more than it brings, however large the table is;
* a failing batch publishes nothing, and the query stops with the error.

When the project table is bucketed (`plans.runs.bucket_projects`), the metrics fact is folded
from per-bucket partial aggregates, of which only those of changed keys are recomputed.

The Structured Streaming checkpoint records which files each batch read, so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundwise.plans.facts import disaster_metrics
from fundwise.plans.incremental import ESTIMATE_PARTIALS, PARTIALS, affected_groups, refresh_estimates, refresh_from_partials, refresh_metrics, seed_partials
from fundwise.plans.ingest import ingest_changes
from fundwise.plans.runs import PROJECTS
from fundwise.schemas import KEY
from fundwise.sources.api import PagedApiSource
from fundwise.storage import Warehouse, read_entry, stored_rows

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def _bucketed(warehouse: Warehouse) -> bool:
    return isinstance(stored_rows(warehouse.entry(PROJECTS)), dict)


class StreamSink:
    """Applies batches of landed pages to a warehouse; applying one again changes nothing."""

    def __init__(self, warehouse: Warehouse, run_ts: dt.datetime, *, with_metrics: bool = False, with_estimates: bool = False):
        self.warehouse = warehouse
        self.run_ts = run_ts
        self.with_metrics = with_metrics
        self.with_estimates = with_estimates

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        spark = pages.sparkSession
        staging = wh.stage()
        try:
            _, changed = ingest_changes(spark, pages, staging, PROJECTS)
            if _bucketed(wh):
                if self.with_estimates:
                    refresh_estimates(spark, wh, staging, changed)
                if self.with_metrics:
                    refresh_from_partials(spark, wh, staging, changed, self.run_ts)
            elif self.with_metrics:
                new = read_entry(spark, staging.tables[PROJECTS])
                groups = affected_groups(wh.read(PROJECTS), new, changed.select(*KEY).distinct())
                staging.write("fact_disaster_metrics", refresh_metrics(wh.read("fact_disaster_metrics"), new, groups, self.run_ts))
            staging.publish()
        except BaseException:
            staging.discard()
            raise


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    run_ts: dt.datetime,
    *,
    with_metrics: bool = False,
    with_estimates: bool = False,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream from `landing_dir` (Parquet files of landed pages) into `warehouse`.

    With `with_estimates` every batch also brings the table `disaster_estimates` up to date.
    With `available_now` it drains what has landed and stops; otherwise it runs on
    a processing-time trigger until stopped. Returns the StreamingQuery.
    """
    source = (
        spark.readStream.schema(PAGES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")  # landing folders may nest (per run, per day)
        .parquet(landing_dir)
    )
    return _started(source, warehouse, checkpoint, run_ts, with_metrics, with_estimates, available_now)


def stream_api(
    spark: SparkSession,
    options: dict[str, str],
    warehouse: Warehouse,
    checkpoint: str,
    run_ts: dt.datetime,
    *,
    with_metrics: bool = False,
    with_estimates: bool = False,
    available_now: bool = True,
):
    """Start the stream of an API's new records into `warehouse`, without a landing folder.

    `options` are those of the paged API source. The API must only append: a record that it
    changes in place is not asked for again.
    """
    spark.dataSource.register(PagedApiSource)
    pages = spark.readStream.format("paged_api").options(**options).load()
    source = pages.select(F.col("page_offset").alias("page_id"), F.lit(0).cast("bigint").alias("run_id"), "page_offset", "fetched_at", "body")
    return _started(source, warehouse, checkpoint, run_ts, with_metrics, with_estimates, available_now)


def _started(
    source: DataFrame, warehouse: Warehouse, checkpoint: str, run_ts: dt.datetime, with_metrics: bool, with_estimates: bool, available_now: bool
):
    spark = source.sparkSession
    if with_estimates:
        if not _bucketed(warehouse):
            raise ValueError("the overview of disasters needs a project table in buckets")
        if not warehouse.has(ESTIMATE_PARTIALS):
            seed_partials(spark, warehouse, ESTIMATE_PARTIALS)
    if with_metrics and not warehouse.has("fact_disaster_metrics"):
        raise ValueError("the warehouse has no metrics fact to keep current")
    if with_metrics:
        current = warehouse.read("fact_disaster_metrics")
        if current.isEmpty():
            staging = warehouse.stage()
            staging.write("fact_disaster_metrics", disaster_metrics(warehouse.read(PROJECTS), run_ts))
            staging.publish()
        if _bucketed(warehouse) and not warehouse.has(PARTIALS):
            seed_partials(spark, warehouse)
    writer = source.writeStream.foreachBatch(StreamSink(warehouse, run_ts, with_metrics=with_metrics, with_estimates=with_estimates)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
