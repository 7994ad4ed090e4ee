"""Generic operators: defaults, last row per key, first arrival, publish of several tables."""

from pyspark.sql import functions as F

from fundwise import config
from fundwise.operators.keys import with_defaults
from fundwise.storage import Warehouse, publish_tables


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "k int, status string")
    out = with_defaults(df, {"status": F.lit("IDLE"), "records_processed": F.lit(0)}).first()
    assert out.status is None and out.records_processed == 0


def test_publish_is_all_or_nothing(spark):
    wh = Warehouse(spark, config.scratch_path(spark, "publish"))
    publish_tables(wh, {"a": spark.range(3), "b": spark.range(2)})
    assert wh.read("a").count() == 3 and wh.read("b").count() == 2
    version = wh.version()
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    try:
        publish_tables(wh, {"a": spark.range(10), "b": failing})
        raise AssertionError("expected the write to fail")
    except Exception as err:
        assert "boom" in str(err)
    assert wh.version() == version and wh.read("a").count() == 3


def test_table_level_cleaning_steps(spark):
    import datetime as dt
    from decimal import Decimal

    from fundwise.operators.cleaning import (
        cast_to_schema, coerce_amounts, coerce_timestamps, conform, normalize_nulls, rename_columns, truncate_strings,
    )
    from fundwise.schemas import PROJECT_SCHEMA, SOURCE_FIELDS

    raw = spark.createDataFrame(
        [("7", "2021-03-04T05:06:07+02:00", "1.005", "nan", "abcdef", "x", float("nan"))],
        "disasterNumber string, declarationDate string, projectAmount string, county string, "
        "stateAbbreviation string, extraField string, score double",
    )
    df = rename_columns(raw, SOURCE_FIELDS)
    df = coerce_timestamps(df, ["declaration_date"])
    df = coerce_amounts(df, ["project_amount", "total_obligated"])
    df = normalize_nulls(df)
    df = truncate_strings(df, {"state_abbreviation": 2})
    kept, skipped = conform(df, PROJECT_SCHEMA)
    assert skipped == ["extraField", "score"]
    row = cast_to_schema(kept, PROJECT_SCHEMA).first()
    assert row.disaster_number == 7 and row.declaration_date == dt.datetime(2021, 3, 4, 3, 6, 7)
    assert row.project_amount == Decimal("1.01") and row.county is None and row.state_abbreviation == "ab"
    assert normalize_nulls(raw).first().score is None
