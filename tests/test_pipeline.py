"""Ledger, warehouse publishing and the whole run, including failures."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fundwise import config
from fundwise.plans.runs import (
    LEDGER, METRICS, PROJECTS, SAMPLES, PipelineError, init_warehouse, refresh_facts, run_pipeline,
)
from fundwise.schemas import PROCESS_NAME, PROJECT_COLUMNS, PROJECT_SCHEMA
from tests.test_ingest import envelope, pages_df

RUN_TS = dt.datetime(2027, 1, 1)
AS_OF = dt.date(2026, 12, 31)


def ledger_rows(df):
    return {r.process_name: r for r in df.collect()}


def _warehouse(spark, sf_dir):
    return init_warehouse(spark, config.scratch_path(spark, "pipeline"), AS_OF, RUN_TS,
                          projects_path=os.path.join(sf_dir, "project_base.parquet"),
                          ledger=spark.read.parquet(os.path.join(sf_dir, "etl_control.parquet")))


def test_run_publishes_everything_and_counts(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    pages = spark.read.parquet(os.path.join(sf0001, "pa_pages.parquet"))
    summary = run_pipeline(spark, pages, wh, RUN_TS)
    projects = wh.read(PROJECTS)
    assert summary.projects_stored == projects.count()
    assert summary.metrics_rows == wh.read(METRICS).count()
    assert summary.samples_rows == wh.read(SAMPLES).count() == projects.where("project_amount is not null").count()
    assert wh.read(METRICS).groupBy().sum("total_projects").first()[0] == projects.count()
    row = ledger_rows(wh.read(LEDGER))[PROCESS_NAME]
    assert (row.status, row.records_processed, row.last_run_timestamp) == ("COMPLETED", projects.count(), RUN_TS)


@pytest.mark.parametrize("step", ["ingest", "facts", "ledger", "publish"])
def test_failure_leaves_tables_and_records_failed(spark, sf0001, step):
    wh = _warehouse(spark, sf0001)
    before = wh.manifest()
    old_count = ledger_rows(wh.read(LEDGER))[PROCESS_NAME].records_processed
    pages = spark.read.parquet(os.path.join(sf0001, "pa_pages.parquet"))

    def fail(name):
        if name == step:
            raise RuntimeError("stop")

    with pytest.raises(PipelineError):
        run_pipeline(spark, pages, wh, RUN_TS, on_step=fail)
    after = wh.manifest()
    assert all(after[t] == before[t] for t in (PROJECTS, METRICS, SAMPLES))
    row = ledger_rows(wh.read(LEDGER))[PROCESS_NAME]
    assert (row.status, row.records_processed, row.last_run_timestamp) == ("FAILED", old_count, RUN_TS)


def test_bad_page_fails_the_run(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    before = wh.manifest()
    with pytest.raises(PipelineError):
        run_pipeline(spark, pages_df(spark, [envelope([{"disasterNumber": 1, "pwNumber": "nan"}])]), wh, RUN_TS)
    assert wh.manifest()[PROJECTS] == before[PROJECTS]


def test_refresh_publishes_both_or_neither(spark):
    wh = init_warehouse(spark, config.scratch_path(spark, "refresh"), AS_OF, RUN_TS)
    ok_row = {c: None for c in PROJECT_COLUMNS}
    ok_row.update(disaster_number=1, pw_number="1", project_amount=Decimal("5.00"), damage_category_descrip="D")
    staging = wh.stage()
    staging.write(PROJECTS, spark.createDataFrame([ok_row], PROJECT_SCHEMA))
    staging.publish()
    assert refresh_facts(spark, wh, RUN_TS) == {METRICS: 1, SAMPLES: 1}
    good = wh.manifest()
    bad_row = dict(ok_row, pw_number="2", damage_category_descrip="D" * 101)
    staging = wh.stage()
    staging.write(PROJECTS, spark.createDataFrame([ok_row, bad_row], PROJECT_SCHEMA))
    staging.publish()
    with pytest.raises(Exception):
        refresh_facts(spark, wh, RUN_TS)
    after = wh.manifest()
    assert after[METRICS] == good[METRICS] and after[SAMPLES] == good[SAMPLES]
    assert wh.read(METRICS).count() == 1
