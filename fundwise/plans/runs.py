"""The warehouse and its whole run: ingest, fact refresh, ledger.

Tables of a warehouse (see `fundwise.storage.Warehouse`):

    public_assistance_projects  keyed project table, maintained by upsert
    fact_disaster_metrics       per disaster and state, rebuilt in full
    fact_project_samples        per funded project, rebuilt in full
    dim_location, dim_date      seeded dimensions
    etl_control                 run ledger

A run stages the new project table, both facts and the updated ledger in fresh
folders and publishes them with one manifest switch, so readers see the state
before or after the run and never a mix. On any error the staged folders are
discarded, only the ledger is republished with FAILED (its count kept), and the
error is re-raised. Rerunning from the start is safe: the published state is
exactly the one before the failed attempt.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundwise.plans.dimensions import dim_date, dim_location
from fundwise.plans.facts import disaster_metrics, project_samples
from fundwise.plans.ingest import IngestResult, empty_projects, ingest, ingest_buckets, ingest_changes, with_bucket
from fundwise.plans.ledger import record_run, seed_ledger
from fundwise.schemas import AUDIT_COLUMNS, KEY, LEDGER_SCHEMA, METRICS_SCHEMA, SAMPLES_SCHEMA
from fundwise.storage import Warehouse, changeable, has_changes, read_buckets, read_entry

log = logging.getLogger(__name__)

PROJECTS = "public_assistance_projects"
METRICS = "fact_disaster_metrics"
SAMPLES = "fact_project_samples"
LOCATION = "dim_location"
CALENDAR = "dim_date"
LEDGER = "etl_control"


class PipelineError(RuntimeError):
    """A run failed; the ledger records FAILED and published tables are unchanged."""


def init_warehouse(
    spark: SparkSession,
    root: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    *,
    projects_path: str | None = None,
    ledger: DataFrame | None = None,
    reset: bool = False,
) -> Warehouse:
    """Create (or with `reset`, recreate) the six tables and seed the dimensions.

    `projects_path` registers an existing project table in place (no copy);
    `ledger` seeds the ledger, else it starts with the pipeline's IDLE row.
    """
    wh = Warehouse(spark, root)
    if wh.version() and not reset:
        return wh
    staging = wh.stage()
    try:
        if projects_path:
            staging.add(PROJECTS, projects_path)
        else:
            staging.write(PROJECTS, empty_projects(spark))
        staging.write(METRICS, spark.createDataFrame([], METRICS_SCHEMA))
        staging.write(SAMPLES, spark.createDataFrame([], SAMPLES_SCHEMA))
        staging.write(LOCATION, dim_location(spark).coalesce(1))
        staging.write(CALENDAR, dim_date(spark, as_of).coalesce(1))
        seeded = ledger if ledger is not None else seed_ledger(spark, run_ts)
        staging.write(LEDGER, seeded.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).coalesce(1))
        staging.publish()
    except BaseException:
        staging.discard()
        raise
    return wh


def ingest_projects(spark: SparkSession, pages: DataFrame, warehouse: Warehouse, staging, **options):
    """Stage the project table after `pages`; bucketed tables rewrite touched buckets only, and
    one kept as changes gets those of the pages. Returns the ingest result and the staged table."""
    entry = warehouse.entry(PROJECTS)
    if has_changes(entry):
        return _ingest_changes(spark, pages, staging, **options)
    if isinstance(entry, dict):
        loaded = ingest_buckets(spark, pages, staging, PROJECTS, entry, **options)
        return loaded, read_buckets(spark, staging.tables[PROJECTS])
    loaded = ingest(spark, pages, warehouse.read(PROJECTS), staging.folder(PROJECTS), **options)
    staging.add(PROJECTS, loaded.path)
    return loaded, spark.read.parquet(loaded.path)


def _ingest_changes(spark: SparkSession, pages: DataFrame, staging, touched_keys_path: str | None = None):
    report, records = ingest_changes(spark, pages, staging, PROJECTS)
    if touched_keys_path:
        records.select(*KEY).distinct().write.mode("error").parquet(touched_keys_path)
    entry = staging.tables[PROJECTS]
    projects = read_entry(spark, entry)
    return IngestResult(entry, report.records_submitted, projects.count(), report.skipped_fields), projects


def keep_changes(warehouse: Warehouse) -> None:
    """From now on, loads add their changes to the project table instead of writing it anew."""
    staging = warehouse.stage()
    staging.tables[PROJECTS] = changeable(warehouse.entry(PROJECTS), KEY, AUDIT_COLUMNS)
    staging.publish()


def bucket_projects(warehouse: Warehouse, num_buckets: int) -> None:
    """Rewrite the published project table as `num_buckets` key buckets, so later
    upserts rewrite only the buckets they touch.

    Every task writes its own rows of each bucket; the table isn't shuffled for it.
    """
    staging = warehouse.stage()
    try:
        staging.write_buckets(PROJECTS, with_bucket(warehouse.read(PROJECTS), num_buckets), num_buckets)
        staging.publish()
    except BaseException:
        staging.discard()
        raise


def _write_counted(staging, table: str, df: DataFrame) -> int:
    obs = Observation(f"{table}_rows")
    staging.write(table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def stage_facts(staging, projects: DataFrame, run_ts: dt.datetime, with_number: bool = False) -> dict[str, int]:
    """Write both facts into `staging`; returns rows written per fact. `with_number` as in `project_samples`."""
    return {
        METRICS: _write_counted(staging, METRICS, disaster_metrics(projects, run_ts)),
        SAMPLES: _write_counted(staging, SAMPLES, project_samples(projects, run_ts, with_number=with_number)),
    }


def refresh_facts(spark: SparkSession, warehouse: Warehouse, run_ts: dt.datetime, with_number: bool = False) -> dict[str, int]:
    """Rebuild both facts from the published project table and publish them together."""
    projects = warehouse.read(PROJECTS)
    staging = warehouse.stage()
    try:
        counts = stage_facts(staging, projects, run_ts, with_number)
        staging.publish()
    except BaseException:
        staging.discard()
        raise
    return counts


@dataclass
class RunSummary:
    records_submitted: int
    projects_stored: int
    metrics_rows: int
    samples_rows: int
    status: str = "COMPLETED"


def record_failure(spark: SparkSession, warehouse: Warehouse, run_ts: dt.datetime) -> None:
    staging = warehouse.stage()
    try:
        staging.write(LEDGER, record_run(warehouse.read(LEDGER), "FAILED", run_ts).coalesce(1))
        staging.publish()
    except BaseException:
        staging.discard()
        raise


def run_pipeline(
    spark: SparkSession,
    pages: DataFrame,
    warehouse: Warehouse,
    run_ts: dt.datetime,
    *,
    on_step: Callable[[str], None] | None = None,
    facts: Callable[..., dict[str, int]] = stage_facts,
) -> RunSummary:
    """Ingest `pages`, rebuild both facts, record COMPLETED, publish all at once.

    `on_step(name)` is called before each step ('ingest', 'facts', 'ledger',
    'publish'), e.g. for progress reporting. `facts` stages the facts and counts their
    rows, as `stage_facts` does. On any error: FAILED is recorded and
    PipelineError raised, with every other published table unchanged.
    """
    step = on_step or (lambda name: None)
    staging = warehouse.stage()
    try:
        step("ingest")
        loaded, projects = ingest_projects(spark, pages, warehouse, staging)
        step("facts")
        counts = facts(staging, projects, run_ts)
        step("ledger")
        ledger = record_run(warehouse.read(LEDGER), "COMPLETED", run_ts, loaded.projects_stored)
        staging.write(LEDGER, ledger.coalesce(1))
        step("publish")
        staging.publish()
    except BaseException as err:
        staging.discard()
        log.error("run failed: %s", err)
        record_failure(spark, warehouse, run_ts)
        raise PipelineError(str(err)) from err
    return RunSummary(loaded.records_submitted, loaded.projects_stored, counts[METRICS], counts[SAMPLES])


def summary_frame(spark: SparkSession, summary: RunSummary) -> DataFrame:
    """The run's counts as a one-row DataFrame."""
    return spark.createDataFrame(
        [asdict(summary)],
        "records_submitted bigint, projects_stored bigint, metrics_rows bigint, samples_rows bigint, status string",
    )
