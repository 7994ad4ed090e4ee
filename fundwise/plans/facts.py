"""The two funding facts, rebuilt in full from the project table.

`disaster_metrics`: one row per (disaster_number, state_abbreviation), a null state
being its own group; a single partial/final hash aggregation with all measures in
one pass. `project_samples`: one row per project with a non-null amount, with the
large-project flag and the amount band; map-only apart from the dense key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.operators.aggregates import amount_band, count_equal, exact_average
from fundwise.operators.keys import with_surrogate_key
from fundwise.schemas import LARGE_ABOVE, MEDIUM_BELOW, METRICS_SCHEMA, SAMPLES_SCHEMA, SAMPLES_WIDTHS, SMALL_BELOW


def run_ts_literal(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp_ntz")


def metrics_groups(projects: DataFrame) -> DataFrame:
    """Per (disaster_number, state_abbreviation): every measure of the metrics fact but its key."""
    amount = F.col("project_amount")
    total = F.sum(amount)
    return projects.groupBy("disaster_number", "state_abbreviation").agg(
        F.min("declaration_date").alias("declaration_date"),
        F.count(F.lit(1)).cast("int").alias("total_projects"),
        total.cast("decimal(18,2)").alias("total_funding"),
        exact_average(total, F.count(amount)).cast("decimal(18,2)").alias("avg_project_amount"),
        F.max(amount).alias("max_project_amount"),
        count_equal(F.col("project_size"), "Small").cast("int").alias("small_projects"),
        count_equal(F.col("project_size"), "Medium").cast("int").alias("medium_projects"),
        count_equal(F.col("project_size"), "Large").cast("int").alias("large_projects"),
    )


def disaster_metrics(projects: DataFrame, run_ts: dt.datetime, *, num_partitions: int | None = None) -> DataFrame:
    """fact_disaster_metrics; fact_key follows disaster_number, then state (nulls last)."""
    groups = metrics_groups(projects).withColumn("last_updated", run_ts_literal(run_ts))
    keyed = with_surrogate_key(
        groups,
        "fact_key",
        [F.col("disaster_number").asc_nulls_last(), F.col("state_abbreviation").asc_nulls_last()],
        num_partitions=num_partitions,
    )
    return keyed.select(*METRICS_SCHEMA.fieldNames())


def _checked_width(column: str, width: int) -> Column:
    c = F.col(column)
    return F.when(
        F.length(c) > width,
        F.raise_error(F.concat(F.lit(f"{column} exceeds {width} characters: "), F.substring(c, 1, 40))),
    ).otherwise(c).alias(column)


def samples_rows(projects: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """The project fact's columns without a dense key (purely map-side); `keep` names
    input columns to carry in front, e.g. an id computed elsewhere."""
    amount = F.col("project_amount")
    return projects.where(amount.isNotNull()).select(
        *keep,
        "disaster_number",
        "state_abbreviation",
        "declaration_date",
        "project_amount",
        F.col("damage_category_descrip").alias("damage_category"),
        "project_size",
        (amount > F.lit(LARGE_ABOVE)).alias("is_large_project"),
        amount_band(amount, SMALL_BELOW, MEDIUM_BELOW).alias("amount_category"),
        run_ts_literal(run_ts).alias("last_updated"),
    )


def checked_samples(projects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """`samples_rows` with `pw_number`. A kept row whose damage category is longer than the
    column fails the job, so a caller that writes before publishing publishes nothing."""
    rows = samples_rows(projects, run_ts, keep=("pw_number",))
    return rows.select(*[_checked_width(c, SAMPLES_WIDTHS[c]) if c in SAMPLES_WIDTHS else F.col(c) for c in rows.columns])


def project_samples(
    projects: DataFrame, run_ts: dt.datetime, *, num_partitions: int | None = None, with_number: bool = False
) -> DataFrame:
    """fact_project_samples; project_id follows (disaster_number, pw_number). `with_number`
    adds `pw_number`, by which a later batch finds its projects again."""
    keyed = with_surrogate_key(
        checked_samples(projects, run_ts),
        "project_id",
        [F.col("disaster_number").asc_nulls_last(), F.col("pw_number").asc_nulls_last()],
        num_partitions=num_partitions,
    )
    return keyed.select(*SAMPLES_SCHEMA.fieldNames(), *["pw_number"] * with_number)
