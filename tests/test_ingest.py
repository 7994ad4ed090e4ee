"""Ingest: the Spark upsert against a row-at-a-time fold, the worked example, failures."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundwise import config
from fundwise.plans.ingest import LoadError, empty_projects, ingest
from fundwise.schemas import PROJECT_COLUMNS, PROJECT_SCHEMA
from tests import brute_force
from tests.compare import assert_same


def pages_df(spark, bodies, start_id=1):
    rows = [(start_id + i, 1, i * 100, dt.datetime(2026, 6, 1, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, run_id long, page_offset long, fetched_at timestamp_ntz, body string")


def envelope(records):
    return json.dumps({"metadata": {"count": len(records)}, "PublicAssistanceFundedProjectsDetails": records})


def run_ingest(spark, pages, base, **kw):
    out = config.scratch_path(spark, "test-ingest")
    result = ingest(spark, pages, base, out, **kw)
    return result, spark.read.parquet(result.path)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_matches_row_at_a_time_fold(spark, data_root, scale, threshold):
    data_dir = os.path.join(data_root, scale)
    pages = spark.read.parquet(f"{data_dir}/pa_pages.parquet")
    base = spark.read.parquet(f"{data_dir}/project_base.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        result, table = run_ingest(spark, pages, base)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = brute_force.fold([r.asDict() for r in base.collect()], [r.asDict() for r in pages.collect()])
    got = [r.asDict() for r in table.collect()]
    assert_same(got, expected, list(PROJECT_COLUMNS))
    assert result.projects_stored == len(expected)
    submitted = sum(1 for _ in brute_force.landed([r.asDict() for r in pages.collect()]))
    assert result.records_submitted == submitted
    assert result.skipped_fields == sorted(result.skipped_fields)


# Records made up for the test, following the documented worked example.
WORKED = [
    {"disasterNumber": 4001, "pwNumber": "1", "stateAbbreviation": "TX", "declarationDate": "2020-03-01T00:00:00.000Z", "projectSize": "Small", "projectAmount": 500, "extraField": "x"},
    {"disasterNumber": 4001, "pwNumber": "2", "stateAbbreviation": "TX", "declarationDate": "2020-02-15T00:00:00.000Z", "projectSize": "Small", "projectAmount": 9999.99},
    {"disasterNumber": 4001, "pwNumber": "3", "stateAbbreviation": "TX", "declarationDate": "2020-03-01T00:00:00.000Z", "projectSize": "Medium", "projectAmount": "10000"},
    {"disasterNumber": 4001, "pwNumber": "4", "stateAbbreviation": "TX", "declarationDate": "junk", "projectSize": "Large", "projectAmount": 100000},
    {"disasterNumber": 4001, "pwNumber": "1", "stateAbbreviation": "TX", "declarationDate": "2020-03-01T00:00:00.000Z", "projectSize": "Large", "projectAmount": 100000.01},
    {"disasterNumber": 4001, "pwNumber": "5", "stateAbbreviation": "", "declarationDate": "2020-03-01T00:00:00.000Z", "projectSize": "small", "projectAmount": "abc"},
    {"disasterNumber": 4002, "pwNumber": "1", "stateAbbreviation": "PR", "declarationDate": None, "projectSize": "None", "projectAmount": -25.51},
    {"disasterNumber": 4002, "pwNumber": "2", "stateAbbreviation": "PR", "declarationDate": None, "projectSize": "Small", "projectAmount": None},
]


def test_worked_example(spark):
    result, table = run_ingest(spark, pages_df(spark, [envelope(WORKED)]), empty_projects(spark))
    assert result.records_submitted == 8
    assert result.projects_stored == 7
    assert result.skipped_fields == ["extraField"]
    rows = {(r.disaster_number, r.pw_number): r for r in table.collect()}
    assert rows[(4001, "1")].project_amount == Decimal("100000.01")
    assert rows[(4001, "1")].project_size == "Large"
    assert rows[(4001, "4")].declaration_date is None
    assert rows[(4001, "5")].project_amount == Decimal("0.00")
    assert rows[(4001, "5")].state_abbreviation is None
    assert rows[(4002, "1")].project_size is None
    assert rows[(4002, "2")].project_amount == Decimal("0.00")
    # Amount fields no record of the page carries are null, not 0.
    assert all(r.federal_share_obligated is None and r.total_obligated is None for r in rows.values())


def test_update_keeps_columns_the_page_lacks(spark):
    base_row = {c: None for c in PROJECT_COLUMNS}
    base_row.update(disaster_number=7, pw_number="9", county="Old County", incident_type="Flood",
                    project_amount=Decimal("5.00"), created_at=dt.datetime(2020, 1, 1))
    base = spark.createDataFrame([base_row], PROJECT_SCHEMA)
    page1 = envelope([{"disasterNumber": 7, "pwNumber": "9", "county": None, "projectAmount": "1.005"}])
    page2 = envelope([{"disasterNumber": 7, "pwNumber": "9", "incidentType": "Fire"}])
    _, table = run_ingest(spark, pages_df(spark, [page1, page2]), base)
    (row,) = table.collect()
    assert row.county is None  # carried as null: overwritten
    assert row.incident_type == "Fire"  # later page carries it
    assert row.project_amount == Decimal("1.01")  # page 2 lacks amounts: page 1 value stays
    assert row.created_at is None  # touched keys lose audit stamps


def test_key_truncation_merges_and_later_wins(spark):
    long_a = "X" * 50 + "-A"
    long_b = "X" * 50 + "-B"
    page = envelope([
        {"disasterNumber": 1, "pwNumber": long_a, "county": "first"},
        {"disasterNumber": 1, "pwNumber": long_b, "county": "second"},
    ])
    _, table = run_ingest(spark, pages_df(spark, [page]), empty_projects(spark))
    (row,) = table.collect()
    assert row.pw_number == "X" * 50 and row.county == "second"


@pytest.mark.parametrize(
    "record",
    [
        {"disasterNumber": 1, "pwNumber": ""},  # sentinel key becomes null
        {"disasterNumber": 1, "pwNumber": "1", "hash": "f" * 65},
        {"disasterNumber": 1, "pwNumber": "1", "projectAmount": "1e16"},
        {"disasterNumber": 1, "pwNumber": "1", "totalObligated": "inf"},
    ],
)
def test_breaches_fail_and_write_nothing(spark, record):
    out = config.scratch_path(spark, "test-fail")
    with pytest.raises(LoadError):
        ingest(spark, pages_df(spark, [envelope([record])]), empty_projects(spark), out)
    from fundwise.storage import exists

    assert not exists(spark, out)


def test_malformed_body_fails(spark):
    out = config.scratch_path(spark, "test-bad-body")
    with pytest.raises(LoadError):
        ingest(spark, pages_df(spark, ["this is not json"]), empty_projects(spark), out)


def test_empty_pages_give_no_rows(spark):
    bodies = ["{}", json.dumps({"PublicAssistanceFundedProjectsDetails": []}),
              json.dumps({"PublicAssistanceFundedProjectsDetails": None})]
    result, table = run_ingest(spark, pages_df(spark, bodies), empty_projects(spark))
    assert result.records_submitted == 0 and table.count() == 0


def test_repartitioned_and_repeated_pages_give_same_table(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pa_pages.parquet")
    base = spark.read.parquet(f"{sf0001}/project_base.parquet")
    _, once = run_ingest(spark, pages, base)
    shuffled = pages.unionByName(pages).repartition(7, F.rand(3))
    _, twice = run_ingest(spark, shuffled, base)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Applying the same pages again changes nothing (idempotent).
    _, again = run_ingest(spark, pages, once)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


@pytest.mark.parametrize("number", ["01", "1.2.3", "1.", "--1", "1e", "+1", ".5", "0x1"])
def test_numbers_that_json_does_not_know_fail(spark, number):
    body = '{"PublicAssistanceFundedProjectsDetails": [{"disasterNumber": 1, "pwNumber": "1", "projectAmount": %s}]}'
    with pytest.raises(LoadError, match="malformed_page"):
        run_ingest(spark, pages_df(spark, [body % number]), empty_projects(spark))


@pytest.mark.parametrize("number", ["0", "-0", "10.50", "-1.5E+2", "1e2", "12345678901234.56"])
def test_json_numbers_keep_their_value(spark, number):
    body = '{"PublicAssistanceFundedProjectsDetails": [{"disasterNumber": 1, "pwNumber": "1", "projectAmount": %s}], "more": [1, -2]}'
    _, table = run_ingest(spark, pages_df(spark, [body % number]), empty_projects(spark))
    assert table.first().project_amount == Decimal(number).quantize(Decimal("0.01"))
