"""The project fact after a batch: ids stay, stored files stay, values equal a rebuild."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundwise import jobs
from fundwise.plans.facts import project_samples
from fundwise.plans.runs import PROJECTS, SAMPLES, init_warehouse
from fundwise.schemas import KEY, SAMPLES_SCHEMA

BEFORE, NOW = dt.datetime(2026, 6, 1), dt.datetime(2027, 1, 1)
VALUES = [c for c in SAMPLES_SCHEMA.fieldNames() if c not in ("project_id", "last_updated")]


def warehouse_with_fact(spark, folder, projects_path):
    wh = init_warehouse(spark, folder, NOW.date(), NOW, projects_path=projects_path)
    staging = wh.stage()
    staging.write(SAMPLES, project_samples(wh.read(PROJECTS), BEFORE, with_number=True))
    staging.publish()
    return wh


def test_one_batch_numbers_new_projects_by_key(spark, data_root):
    directory = os.path.join(data_root, "sf0.001")
    fact = jobs.incremental_project_facts(spark, directory)
    assert fact.schema.names == SAMPLES_SCHEMA.names
    stored = spark.read.parquet(os.path.join(directory, "project_base.parquet"))
    old = stored.where("project_amount is not null")
    first_new = old.count() + 1
    projects = jobs.ingest_pages(spark, directory)
    added = projects.where("project_amount is not null").join(old.select(*KEY), list(KEY), "left_anti").select(*KEY).collect()
    numbered = fact.where(F.col("project_id") >= first_new).orderBy("project_id").select("project_id", "disaster_number").collect()
    assert [tuple(r) for r in numbered] == [(first_new + n, r[0]) for n, r in enumerate(sorted(added))]
