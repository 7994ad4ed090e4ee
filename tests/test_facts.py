"""Facts, dense keys, dimensions and the incremental refresh."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundwise import config
from fundwise.operators.keys import with_surrogate_key
from fundwise.plans.facts import disaster_metrics, project_samples
from fundwise.plans.ingest import empty_projects, ingest
from fundwise.schemas import PROJECT_COLUMNS, PROJECT_SCHEMA
from tests.test_ingest import WORKED, envelope, pages_df

RUN_TS = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def worked_projects(spark):
    out = config.scratch_path(spark, "facts-worked")
    ingest(spark, pages_df(spark, [envelope(WORKED)]), empty_projects(spark), out)
    return spark.read.parquet(out)


def test_metrics_of_worked_example(spark, worked_projects):
    rows = {(r.disaster_number, r.state_abbreviation): r for r in disaster_metrics(worked_projects, RUN_TS).collect()}
    tx = rows[(4001, "TX")]
    assert (tx.total_projects, tx.total_funding, tx.avg_project_amount, tx.max_project_amount) == (
        4, Decimal("220000.00"), Decimal("55000.00"), Decimal("100000.01"))
    assert (tx.small_projects, tx.medium_projects, tx.large_projects) == (1, 1, 2)
    assert tx.declaration_date == dt.datetime(2020, 2, 15)
    none = rows[(4001, None)]
    assert (none.total_projects, none.total_funding, none.small_projects) == (1, Decimal("0.00"), 0)
    pr = rows[(4002, "PR")]
    assert (pr.total_funding, pr.avg_project_amount, pr.max_project_amount) == (
        Decimal("-25.51"), Decimal("-12.76"), Decimal("0.00"))
    assert pr.declaration_date is None
    keys = sorted(((r.fact_key, r.disaster_number, r.state_abbreviation) for r in rows.values()))
    assert keys == [(1, 4001, "TX"), (2, 4001, None), (3, 4002, "PR")]
    assert all(r.last_updated == RUN_TS for r in rows.values())


def test_samples_of_worked_example(spark, worked_projects):
    got = {(r.disaster_number, r.project_amount): r for r in project_samples(worked_projects, RUN_TS).collect()}
    assert len(got) == 7
    assert got[(4001, Decimal("100000.00"))].amount_category == "Large"
    assert got[(4001, Decimal("100000.00"))].is_large_project is False
    assert got[(4001, Decimal("100000.01"))].is_large_project is True
    assert got[(4001, Decimal("10000.00"))].amount_category == "Medium"
    assert got[(4002, Decimal("-25.51"))].amount_category == "Small"
    ids = sorted(r.project_id for r in got.values())
    assert ids == list(range(1, 8))


def test_average_rounds_once(spark):
    rows = [(1, str(i), Decimal("0.01") if i < 10000 else Decimal("0.00")) for i in range(20001)]
    base = spark.createDataFrame(rows, "disaster_number int, pw_number string, project_amount decimal(18,2)")
    for c in PROJECT_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast(PROJECT_SCHEMA[c].dataType))
    (row,) = disaster_metrics(base.select(*PROJECT_COLUMNS), RUN_TS).collect()
    assert row.avg_project_amount == Decimal("0.00")


def test_long_damage_category_fails_the_build(spark):
    row = {c: None for c in PROJECT_COLUMNS}
    row.update(disaster_number=1, pw_number="1", project_amount=Decimal("1.00"), damage_category_descrip="D" * 101)
    base = spark.createDataFrame([row], PROJECT_SCHEMA)
    with pytest.raises(Exception, match="damage_category"):
        project_samples(base, RUN_TS).collect()


def test_surrogate_key_is_dense_with_a_hot_group(spark):
    # One leading value holds most rows, so its range spans many partitions.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).alias("g"), F.col("id").alias("v")
    )
    keyed = with_surrogate_key(df, "k", [F.col("g"), F.col("v")], num_partitions=7)
    rows = keyed.orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 5001))
    assert [(r.g, r.v) for r in rows] == sorted((r.g, r.v) for r in rows)
