"""Physical plans have the shape the design relies on."""

import datetime as dt
import os
import re

from fundwise.operators.cleaning import clean_records
from fundwise.plans import reports
from fundwise.plans.ingest import cleaned_batch, inspect_batch, merge_batch

RUN_TS = dt.datetime(2027, 1, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pa_pages.parquet"))
    p = plan(clean_records(pages))
    assert "EvalPython" not in p and "PythonUDF" not in p and "from_json" in p


def test_lookup_filters_reach_the_scan(spark, sf001):
    projects = spark.read.parquet(os.path.join(sf001, "project_base.parquet"))
    p = plan(reports.project_lookup(projects, disaster=2196, state="TX"))
    assert "PushedFilters: [IsNotNull(disaster_number), IsNotNull(state_abbreviation), EqualTo(disaster_number,2196)" in p
    narrow = plan(reports.funding_by_state(projects))
    assert "application_title" not in narrow  # pruned columns are not read


def test_top_k_per_state_limits_before_the_shuffle(spark, sf001):
    projects = spark.read.parquet(os.path.join(sf001, "project_base.parquet"))
    p = plan(reports.top_projects_per_state(projects, 10))
    assert p.count("WindowGroupLimit") == 2


def test_upsert_never_gathers_rows_in_one_partition(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pa_pages.parquet"))
    base = spark.read.parquet(os.path.join(sf001, "project_base.parquet"))
    cleaned = cleaned_batch(pages)
    report = inspect_batch(cleaned)
    small = plan(merge_batch(base, cleaned, report, 1 << 30))
    assert re.search(r"BroadcastHashJoin \[.*LeftOuter, BuildRight", small) and "SortMergeJoin" not in small
    large = plan(merge_batch(base, cleaned, report, -1))
    assert re.search(r"(SortMergeJoin|ShuffledHashJoin) \[.*FullOuter", large)
    for p in (small, large):
        assert "SinglePartition" not in p
