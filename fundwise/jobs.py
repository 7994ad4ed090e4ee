"""Entry points: each job takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` (project_base, pa_pages,
run_log, etl_control). Jobs that write tables write them under a new folder next
to the session's checkpoint location and return what they wrote, read back.
Run-time parameters that the jobs fix are module constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fundwise import config
from fundwise.operators.cleaning import clean_records as _clean_records
from fundwise.operators.merge import first_per_key, insert_missing as _insert_missing
from fundwise.plans import landing, reports
from fundwise.plans.api_answers import load_usable, unlisted_projects as _unlisted_projects
from fundwise.plans.dimensions import dim_date, dim_location
from fundwise.plans.double_funding import double_funding_groups as _double_funding_groups
from fundwise.plans.facts import disaster_metrics, project_samples
from fundwise.plans.history import extend_history, funding_change_by_run as _funding_change, start_history, value_sources as _value_sources
from fundwise.plans.incremental import incremental_metrics_refresh, incremental_samples_refresh
from fundwise.plans.ingest import cleaned_batch, empty_projects, ingest, inspect_batch
from fundwise.plans.layout import write_clustered_tables as _write_clustered
from fundwise.plans.ledger import ledger_from_run_log as _ledger_from_run_log
from fundwise.plans.ledger import record_run as _record_run
from fundwise.plans.runs import (
    LEDGER,
    METRICS,
    PROJECTS,
    SAMPLES,
    refresh_facts as _refresh_facts,
    run_pipeline,
    summary_frame,
)
from fundwise.schemas import KEY, SAMPLES_SCHEMA, SOURCE_FIELDS
from fundwise.sources.pages import unnest_records as _unnest_records
from fundwise.sources.tables import read_table, table_path
from fundwise.storage import Warehouse

# Fixed run parameters, so that reruns give the same output.
RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
PREVIOUS_RUN_TS = dt.datetime(2026, 6, 1, 0, 0, 0)
AS_OF = dt.date(2026, 12, 31)
PROJECTED_AS_OF = dt.date(2026, 6, 1)
TOP_K = 10
SAMPLE_FRACTION = 0.25
SAMPLE_SEED = 20260601
LOOKUP = {"state": "TX", "start": dt.datetime(2005, 1, 1), "end": dt.datetime(2015, 1, 1)}


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(config.prepare(spark), data_dir, "project_base")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(config.prepare(spark), data_dir, "pa_pages")


def _warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse whose project table and ledger are the given tables, registered
    in place (nothing is copied); other tables appear as jobs publish them."""
    wh = Warehouse(spark, config.scratch_path(spark, name))
    staging = wh.stage()
    staging.add(PROJECTS, table_path(data_dir, "project_base"))
    staging.add(LEDGER, table_path(data_dir, "etl_control"))
    staging.publish()
    return wh


# -- loading ---------------------------------------------------------------------

def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed page into the stored project table; returns the new table."""
    pages, base = _pages(spark, data_dir), _projects(spark, data_dir)
    out = config.scratch_path(spark, "ingest") + "/" + PROJECTS
    result = ingest(spark, pages, base, out)
    return spark.read.parquet(result.path)


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the project table empty and load every landed page into it."""
    pages = _pages(spark, data_dir)
    wh = Warehouse(spark, config.scratch_path(spark, "reload"))
    recreate = wh.stage()  # drop and recreate the project table: publish an empty one
    recreate.write(PROJECTS, empty_projects(spark))
    recreate.publish()
    staging = wh.stage()
    result = ingest(spark, pages, wh.read(PROJECTS), staging.folder(PROJECTS))
    staging.add(PROJECTS, result.path)
    staging.publish()
    return wh.read(PROJECTS)


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add projects whose keys the stored table lacks (first arrival wins); existing rows untouched."""
    pages, base = _pages(spark, data_dir), _projects(spark, data_dir)
    cleaned = cleaned_batch(pages).persist(StorageLevel.MEMORY_AND_DISK)  # parsed once, used twice
    try:
        inspect_batch(cleaned).raise_on_breach()
        first = first_per_key(cleaned.select("page_id", "pos", *SOURCE_FIELDS.values()), KEY, ("page_id", "pos"))
        extended = _insert_missing(base, first.drop("page_id", "pos"), KEY)
        out = config.scratch_path(spark, "insert-missing") + "/" + PROJECTS
        extended.write.parquet(out)
    finally:
        cleaned.unpersist()
    return spark.read.parquet(out)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every usable record of the stored API answers; the rest is set aside beside the table."""
    projects, out = _projects(spark, data_dir), config.scratch_path(spark, "quarantine")
    load_usable(read_table(spark, data_dir, "api_responses"), projects, f"{out}/{PROJECTS}", f"{out}/set_aside")
    return spark.read.parquet(f"{out}/{PROJECTS}")


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each project, from the stored table on through all landed pages."""
    pages, base = _pages(spark, data_dir), _projects(spark, data_dir)
    out = config.scratch_path(spark, "history") + "/project_history"
    extend_history(start_history(base), pages, out)
    return spark.read.parquet(out)


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per landed array element, fields renamed, values as text."""
    return _unnest_records(_pages(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, cleaned row per landed record, without merging keys."""
    return _clean_records(_pages(spark, data_dir))


# -- facts, ledger, whole run ------------------------------------------------------

def build_disaster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the per-disaster, per-state metrics fact."""
    wh = _warehouse(spark, data_dir, "metrics")
    staging = wh.stage()
    staging.write(METRICS, disaster_metrics(wh.read(PROJECTS), RUN_TS))
    staging.publish()
    return wh.read(METRICS)


def build_project_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the per-project fact with size flag and amount band."""
    wh = _warehouse(spark, data_dir, "samples")
    staging = wh.stage()
    staging.write(SAMPLES, project_samples(wh.read(PROJECTS), RUN_TS))
    staging.publish()
    return wh.read(SAMPLES)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: 56 states and territories with region and division."""
    return dim_location(config.prepare(spark))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension from 2000-01-01 through AS_OF plus two years."""
    return dim_date(config.prepare(spark), AS_OF)


def refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both facts and publish them together; returns rows written per fact."""
    wh = _warehouse(spark, data_dir, "refresh")
    counts = _refresh_facts(spark, wh, RUN_TS)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a completed run in the ledger with the project table's row count."""
    wh = _warehouse(spark, data_dir, "ledger")
    rows = wh.read(PROJECTS).count()
    staging = wh.stage()
    staging.write(LEDGER, _record_run(wh.read(LEDGER), "COMPLETED", RUN_TS, rows).coalesce(1))
    staging.publish()
    return wh.read(LEDGER)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: ingest, both facts, ledger; returns the run's counts."""
    wh = _warehouse(spark, data_dir, "run")
    summary = run_pipeline(spark, _pages(spark, data_dir), wh, RUN_TS)
    return summary_frame(spark, summary)


def ledger_from_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger status fields rebuilt from the history of fetch runs."""
    spark = config.prepare(spark)
    return _ledger_from_run_log(read_table(spark, data_dir, "etl_control"), read_table(spark, data_dir, "run_log"))


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and refresh only the metric groups they touch."""
    wh = _warehouse(spark, data_dir, "incremental")
    staging = wh.stage()
    staging.write(METRICS, disaster_metrics(wh.read(PROJECTS), PREVIOUS_RUN_TS))
    staging.publish()
    incremental_metrics_refresh(spark, wh, _pages(spark, data_dir), RUN_TS)
    return wh.read(METRICS)


def incremental_project_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and refresh the project fact only for projects they name."""
    wh = _warehouse(spark, data_dir, "project-facts")
    staging = wh.stage()
    staging.write(SAMPLES, project_samples(wh.read(PROJECTS), PREVIOUS_RUN_TS, with_number=True))
    staging.publish()
    incremental_samples_refresh(spark, wh, _pages(spark, data_dir), RUN_TS)
    return wh.read(SAMPLES).select(*SAMPLES_SCHEMA.fieldNames())


def write_clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the project table and both facts clustered for their usual reads."""
    projects = _projects(spark, data_dir)
    root = config.scratch_path(spark, "clustered")
    paths = _write_clustered(projects, disaster_metrics(projects, RUN_TS), project_samples(projects, RUN_TS), root)
    return spark.read.parquet(paths[PROJECTS])


# -- reports on the project table ---------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_projects(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funding_by_state = _report(reports.funding_by_state)
funding_by_disaster = _report(reports.funding_by_disaster)
funding_by_month = _report(reports.funding_by_month)
funding_by_weekday = _report(reports.funding_by_weekday)
damage_category_breakdown = _report(reports.damage_category_breakdown)
applicant_funding = _report(reports.applicant_funding)
county_funding = _report(reports.county_funding)
workflow_breakdown = _report(reports.workflow_breakdown)
incident_type_by_year = _report(reports.incident_type_by_year)
mitigation_by_incident = _report(reports.mitigation_by_incident)
federal_share_by_disaster = _report(reports.federal_share_by_disaster)
size_label_mismatch = _report(reports.size_label_mismatch)
large_project_share = _report(reports.large_project_share)
amount_band_distribution = _report(reports.amount_band_distribution)
deobligation_report = _report(reports.deobligation_report)
amount_percentiles_by_state = _report(reports.amount_percentiles_by_state)
obligation_lag = _report(reports.obligation_lag)
cumulative_funding_by_disaster = _report(reports.cumulative_funding_by_disaster)
yearly_state_funding = _report(reports.yearly_state_funding)
quarterly_obligations = _report(reports.quarterly_obligations)
disaster_rank_in_state = _report(reports.disaster_rank_in_state)
null_profile = _report(reports.null_profile)
approx_distinct_applicants = _report(reports.approx_distinct_applicants)
approx_amount_quantiles = _report(reports.approx_amount_quantiles)
double_funding_groups = _report(_double_funding_groups)


def funding_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects and funding per census region and division."""
    return reports.funding_by_region(_projects(spark, data_dir), dim_location(spark))


def unknown_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes the location dimension lacks, with their volume."""
    return reports.unknown_state_report(_projects(spark, data_dir), dim_location(spark))


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects whose declaration day is outside the calendar through AS_OF plus two years."""
    return reports.calendar_coverage_gaps(_projects(spark, data_dir), AS_OF)


def top_projects_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOP_K largest funded projects of every state."""
    return reports.top_projects_per_state(_projects(spark, data_dir), TOP_K)


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOP_K largest rows of the project fact."""
    return reports.top_projects_from_table(_projects(spark, data_dir), RUN_TS, TOP_K)


def metrics_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics fact with region and division of each state."""
    return reports.metrics_with_location(disaster_metrics(_projects(spark, data_dir), RUN_TS), dim_location(spark))


def samples_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project fact with calendar attributes of each declaration day."""
    samples = project_samples(_projects(spark, data_dir), RUN_TS)
    return reports.samples_with_calendar(samples, dim_date(spark, AS_OF))


def project_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects of one state declared within a date range (see LOOKUP)."""
    return reports.project_lookup(_projects(spark, data_dir), **LOOKUP)


def projected_final_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each disaster will have cost in the end, by how older ones grew."""
    return reports.projected_final_funding(_projects(spark, data_dir), PROJECTED_AS_OF)


def unlisted_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored projects that the latest complete listing of the source lacks."""
    projects = _projects(spark, data_dir)
    return _unlisted_projects(read_table(spark, data_dir, "api_responses"), projects)


def approx_funding_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding per state estimated from a SAMPLE_FRACTION sample of projects."""
    return reports.approx_funding_by_state(_projects(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# -- reports on landed pages ------------------------------------------------------------

def _landing(fn, *tables: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        spark = config.prepare(spark)
        return fn(_pages(spark, data_dir), *[read_table(spark, data_dir, t) for t in tables])

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funding_change_by_run = _landing(_funding_change, "project_base")
value_sources = _landing(_value_sources, "project_base")
latest_per_key = _landing(landing.latest_per_key)
change_classification = _landing(landing.change_classification, "project_base")
late_updates_report = _landing(landing.late_updates_report, "project_base")
conflicting_duplicates = _landing(landing.conflicting_duplicates)
hash_change_report = _landing(landing.hash_change_report, "project_base")
key_truncation_collisions = _landing(landing.key_truncation_collisions)
validate_records = _landing(landing.validate_records)
row_fingerprints = _landing(landing.row_fingerprints)
page_inventory = _landing(landing.page_inventory)
run_summary = _landing(landing.run_summary, "run_log")
truncated_text_report = _landing(landing.truncated_text_report)
dirty_value_profile = _landing(landing.dirty_value_profile)
skipped_fields_report = _landing(landing.skipped_fields_report)
