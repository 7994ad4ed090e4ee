"""Dimension lookups. Both dimensions are bounded (56 places, one row per calendar
day), so they are broadcast and the fact side is never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_location(fact: DataFrame, locations: DataFrame, state_col: str = "state_abbreviation") -> DataFrame:
    """Add region and division by exact state code; unknown and null states keep their rows."""
    dim = locations.where(F.col("country_name") == "USA").select(
        F.col("state").alias("_state"), "region", "division"
    )
    return fact.join(F.broadcast(dim), fact[state_col] == F.col("_state"), "left").drop("_state")


def with_calendar(fact: DataFrame, calendar: DataFrame, date_col: str, columns: list[str]) -> DataFrame:
    """Add calendar `columns` of the day of `date_col`; days outside the calendar get nulls."""
    dim = calendar.select(F.col("full_date").alias("_day"), *columns)
    return fact.join(F.broadcast(dim), F.to_date(fact[date_col]) == F.col("_day"), "left").drop("_day")
