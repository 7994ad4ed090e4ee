"""Aggregate expressions with exact decimal semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_average(total: Column, count: Column, scale: int = 2) -> Column:
    """total / count rounded half away from zero to `scale` places, computed on integers.

    Spark's decimal division first rounds to a limited scale, which can round twice;
    this works on the unscaled integers instead. Null when count is 0 or total null.
    """
    factor = 10**scale
    units = F.abs(total * F.lit(factor)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    a = (units * 2 + n).cast("decimal(38,0)")
    b = F.nullif(n * 2, F.lit(0)).cast("decimal(38,0)")
    # floor(a / b) without a rounded decimal division: a - (a mod b) is an exact multiple of b.
    quotient = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")


def count_equal(c: Column, value: str) -> Column:
    """Rows whose value equals `value` exactly; 0 when none."""
    return F.count_if(c == F.lit(value))


def amount_band(amount: Column, small_below=10000, medium_below=100000) -> Column:
    """'Small' below small_below, 'Medium' below medium_below, else 'Large' (null stays null)."""
    return (
        F.when(amount.isNull(), F.lit(None).cast("string"))
        .when(amount < F.lit(small_below), "Small")
        .when(amount < F.lit(medium_below), "Medium")
        .otherwise("Large")
    )
