"""Ingest: landed pages to a clean, current project table (keyed upsert).

The landed pages are parsed and cleaned once (`cleaned_batch`), kept for the two
passes that follow: a cheap inspection (records submitted, rule breaches, fields the
table lacks) and the merge itself. Any breach fails the load before anything is
written. The merge reduces the records to one change row per key, where each
column comes from the last arriving record whose page carries that column, and
applies it to the stored table; `created_at`/`updated_at` become null on every key a
record touches. The new table is written to a fresh folder; publishing it is the
caller's (or `run_pipeline`'s) decision.
"""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundwise.operators.cleaning import clean
from fundwise.operators.merge import fits_broadcast, last_records, latest_per_column, upsert
from fundwise.schemas import AUDIT_COLUMNS, KEY, PROJECT_SCHEMA, VALUE_COLUMNS
from fundwise.sources.pages import landed_records
from fundwise.storage import BUCKET, Staging, read_buckets

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("page_id", "pos")


class LoadError(RuntimeError):
    """A batch breaks a rule of the project table; nothing was published."""


@dataclass
class BatchReport:
    records_submitted: int  # records over distinct page_ids
    rows_seen: int  # record rows including landed copies: a bound on distinct keys
    skipped_fields: list[str] = field(default_factory=list)
    breaches: dict[tuple[str, str], int] = field(default_factory=dict)

    def raise_on_breach(self) -> None:
        if self.breaches:
            detail = ", ".join(f"{rule} on {col}: {n}" for (rule, col), n in sorted(self.breaches.items()))
            raise LoadError(f"batch rejected, no table changed ({detail})")


def cleaned_batch(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Cleaned records with page-carry flags, extra field names and rule breaches; `keep`
    names the page columns to carry along."""
    return clean(landed_records(pages, keep=keep, include_malformed=True), with_flags=True)


def inspect_batch(cleaned: DataFrame) -> BatchReport:
    """Counts, breaches and unknown fields of a cleaned batch: one small aggregation
    (a second one only to detail breaches), nothing collected per row."""
    per_page = cleaned.groupBy("page_id").agg(
        (F.max("pos") + 1).alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("violations")).alias("worst"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("extra_fields")))).alias("extra"),
    )
    # The set of distinct per-page extra-field lists is small (bounded by the source's
    # field combinations), so it travels with the one-row summary.
    summary = per_page.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("submitted"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("worst"), F.lit(0)).alias("worst"),
        F.collect_set(F.when(F.size("extra") > 0, F.col("extra"))).alias("extra"),
    ).first()
    breaches: dict[tuple[str, str], int] = {}
    if summary["worst"]:
        found = (
            cleaned.dropDuplicates(["page_id", "pos"])
            .select(F.explode("violations").alias("v"))
            .groupBy(F.col("v.rule"), F.col("v.column_name"))
            .count()
            .collect()
        )
        breaches = {(r["rule"], r["column_name"]): r["count"] for r in found}
    skipped = sorted({name for names in summary["extra"] for name in names})
    if skipped:
        log.info("skipping fields the project table lacks: %s", skipped)
    return BatchReport(int(summary["submitted"]), int(summary["rows"]), skipped, breaches)


def broadcast_budget(spark: SparkSession) -> int:
    """Bytes a broadcast side may take: Spark's auto-broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b") or "-1"
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw) if raw.lstrip("-").isdigit() else -1


def carried_columns() -> dict[str, Column]:
    return {c: F.col(f"_carried_{c}") for c in VALUE_COLUMNS}


def _changes(cleaned: DataFrame, run_ts: dt.datetime | None):
    changes = latest_per_column(cleaned, KEY, VALUE_COLUMNS, ARRIVAL_ORDER, carried=carried_columns())
    if run_ts is None:
        return changes, AUDIT_COLUMNS, None
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    changes = changes.withColumn("_new_updated_at", F.struct(stamp.alias("v")))
    return changes, (), {"created_at": stamp}


def merge_batch(
    base: DataFrame,
    cleaned: DataFrame,
    report: BatchReport,
    broadcast_bytes: int,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The project table after applying the cleaned batch (lazy).

    Without `run_ts` the audit columns become null on every touched key, as the
    records carry them; with it, touched keys get `updated_at = run_ts` and new keys
    also `created_at = run_ts`.
    """
    changes, reset, on_insert = _changes(cleaned, run_ts)
    return upsert(base, changes, KEY, reset_on_touch=reset, on_insert=on_insert,
                  change_rows_bound=report.rows_seen, broadcast_bytes=broadcast_bytes)


@contextmanager
def merged_batch(
    base: DataFrame,
    cleaned: DataFrame,
    report: BatchReport,
    broadcast_bytes: int,
    run_ts: dt.datetime | None = None,
):
    """`merge_batch` for one write: when the change set is broadcast it is computed
    once and kept (it is bounded by the broadcast budget) for both of its uses,
    then released."""
    changes, reset, on_insert = _changes(cleaned, run_ts)
    held = None
    if fits_broadcast(report.rows_seen, broadcast_bytes):
        held = changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield upsert(base, changes, KEY, reset_on_touch=reset, on_insert=on_insert,
                     change_rows_bound=report.rows_seen, broadcast_bytes=broadcast_bytes)
    finally:
        if held is not None:
            held.unpersist()


@dataclass
class IngestResult:
    path: str | dict  # folder of the new table, or its bucket folders
    records_submitted: int
    projects_stored: int
    skipped_fields: list[str]


def ingest(
    spark: SparkSession,
    pages: DataFrame,
    base: DataFrame,
    out_path: str,
    *,
    touched_keys_path: str | None = None,
    run_ts: dt.datetime | None = None,
) -> IngestResult:
    """Upsert every landed record into `base` and write the new table to `out_path`.

    With `touched_keys_path`, the distinct keys the batch touches are written there
    too (for incremental refreshes downstream). `run_ts` stamps the audit columns
    (see `merge_batch`).

    Raises LoadError, writing nothing, on a null key, a hash_value over 64
    characters, an amount beyond decimal(18,2) or a body that is not JSON.
    """
    cleaned = cleaned_batch(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = inspect_batch(cleaned)
        report.raise_on_breach()
        stored = Observation("projects_stored")
        base = base.select(*PROJECT_SCHEMA.fieldNames())
        with merged_batch(base, cleaned, report, broadcast_budget(spark), run_ts) as table:
            table.observe(stored, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(out_path)
        if touched_keys_path:
            cleaned.select(*KEY).distinct().write.mode("error").parquet(touched_keys_path)
        rows = int(stored.get["rows"])
        log.info("submitted %d records, stored %d projects", report.records_submitted, rows)
        return IngestResult(out_path, report.records_submitted, rows, report.skipped_fields)
    finally:
        cleaned.unpersist()


def empty_projects(spark: SparkSession) -> DataFrame:
    """An empty project table with its declared schema."""
    return spark.createDataFrame([], PROJECT_SCHEMA)


def key_bucket(num_buckets: int) -> Column:
    """Bucket of a project key: a hash of (disaster_number, pw_number), so one large
    disaster spreads over every bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(num_buckets)).cast("int")


def with_bucket(projects: DataFrame, num_buckets: int) -> DataFrame:
    return projects.withColumn(BUCKET, key_bucket(num_buckets))


def bucketize(df: DataFrame, num_buckets: int) -> DataFrame:
    """Project rows with their key bucket, clustered so each task writes few buckets."""
    return with_bucket(df, num_buckets).repartition(BUCKET).sortWithinPartitions(BUCKET, *KEY)


def ingest_buckets(
    spark: SparkSession,
    pages: DataFrame,
    staging: Staging,
    table: str,
    entry: dict,
    *,
    touched_keys_path: str | None = None,
    run_ts: dt.datetime | None = None,
) -> IngestResult:
    """Upsert into a bucketed project table, reading and rewriting only the buckets
    that the batch's keys fall in; every other bucket folder is kept as it is.

    The set of touched buckets is bounded by the bucket count. A batch touching
    every bucket costs the same as `ingest`; a small batch costs a small share.
    """
    n = int(entry["buckets"])
    cleaned = cleaned_batch(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = inspect_batch(cleaned)
        report.raise_on_breach()
        touched = sorted(
            r[0] for r in cleaned.select(key_bucket(n).alias("b")).distinct().collect() if r[0] is not None
        )
        base = read_buckets(spark, entry, touched).select(*PROJECT_SCHEMA.fieldNames())
        keep = {b: p for b, p in entry["parts"].items() if int(b) not in set(touched)}
        with merged_batch(base, cleaned, report, broadcast_budget(spark), run_ts) as merged:
            new_entry = staging.write_buckets(table, bucketize(merged, n), n, keep, entry.get("rows"))
        if touched_keys_path:
            cleaned.select(*KEY).distinct().write.mode("error").parquet(touched_keys_path)
        stored = sum(new_entry["rows"].values())
        return IngestResult(new_entry["parts"], report.records_submitted, stored, report.skipped_fields)
    finally:
        cleaned.unpersist()


def ingest_changes(spark: SparkSession, pages: DataFrame, staging: Staging, table: str) -> tuple[BatchReport, DataFrame]:
    """Stage what `pages` say about their projects as changes of the stored table.

    Nothing stored is read or written again. Pages count in the order of their page_id,
    whenever they come, and a page that comes again changes nothing. Returns the report and
    the rows written. Raises LoadError as `ingest` does.
    """
    cleaned = cleaned_batch(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = inspect_batch(cleaned)
        report.raise_on_breach()
        records = last_records(cleaned, KEY, VALUE_COLUMNS, ARRIVAL_ORDER, carried_columns())
        return report, staging.write_changes(table, records, KEY, AUDIT_COLUMNS)
    finally:
        cleaned.unpersist()
