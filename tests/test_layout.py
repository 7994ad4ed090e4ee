"""How much of the clustered project table a filter still has to read. All rows are invented."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from fundwise.plans.layout import curve_place, declared_between, write_clustered_projects

SCHEMA = "disaster_number int, state_abbreviation string, declaration_date timestamp_ntz, pw_number string, applicant_id string"


def rows_read(df):
    """Rows that the scan hands on after skipping row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    random.seed(1)
    states, day = [a + b for a in "ABCDEFG" for b in "KLMNOPQ"], dt.datetime(2000, 1, 1)
    rows = [
        (random.randrange(1000, 5000) if n % 3 else 7777, random.choice(states), day + dt.timedelta(days=random.randrange(9000)), f"{2 * n}", f"a{n % 900}")
        for n in range(20_000)
    ] + [(1, None, None, "-", None)]
    path = write_clustered_projects(spark.createDataFrame(rows, SCHEMA), f"{tmp_path_factory.mktemp('layout')}/projects", num_partitions=256)
    table = spark.read.parquet(path)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(rows, key=repr)
    return table


@pytest.mark.parametrize("condition", ["disaster_number = 2500", "state_abbreviation = 'CM'"])
def test_each_filter_alone_reads_a_small_share(stored, condition):
    found = stored.where(condition)
    assert 0 < found.count() and rows_read(found) < 0.3 * stored.count()


def test_a_date_range_alone_reads_a_small_share(spark, stored):
    path = os.path.dirname(stored.inputFiles()[0])
    start, end = dt.datetime(2010, 5, 1), dt.datetime(2010, 6, 1)
    found = declared_between(spark, path, start, end)
    assert 0 < found.count() == stored.where((F.col("declaration_date") >= start) & (F.col("declaration_date") < end)).count()
    assert rows_read(found) < 0.3 * stored.count()
    assert declared_between(spark, path, dt.datetime(1990, 1, 1), dt.datetime(1991, 1, 1)).count() == 0


def test_bloom_filters_skip_values_inside_the_range(stored):
    assert stored.where("pw_number = '10000'").count() == 1
    assert rows_read(stored.where("pw_number = '10000'")) < 0.2 * stored.count()
    assert rows_read(stored.where("pw_number = '10001'")) < 0.2 * stored.count()
    assert rows_read(stored.where(F.col("applicant_id") == "a5000")) < 0.2 * stored.count()


def test_places_interleave_the_ranges_of_each_column(spark):
    rows = spark.createDataFrame([(n // 4, n % 4) for n in range(16)] + [(None, 3)], "a int, b int")
    places = {(r.a, r.b): r["_place"] for r in curve_place(rows, ["a", "b"], bits=1).collect()}
    # One border in each column: the upper half of a gives 1, that of b 2.
    assert places[0, 0] == 0 and places[3, 0] == 1 and places[0, 3] == 2 and places[3, 3] == 3 and places[None, 3] == 2
