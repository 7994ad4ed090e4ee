"""Typing and cleaning of landed records by the project table's rules.

The rules, applied per field in this order:

* fields are renamed to the table's snake_case columns (`hash` -> `hash_value`);
* the exact strings 'NaT', 'nan', 'None' and '' become null, in every field;
* dates accept ISO 8601 only; offsets are converted to UTC, no offset means UTC;
* amounts accept numbers and numeric text (exponent allowed) and round half away
  from zero to cents; a null, junk or missing value is 0 when the record's page
  carries the field at all, and null when no record of the page has it;
* text is cut to the column's width in code points (`hash_value` is not cut);
* `disaster_number` becomes an integer (a JSON number 4001.0 is one, the text "4001.0" is not).

Each cleaned record also carries, per column, whether its page carries the field
(`_carried_<column>`), which decides what a keyed upsert may overwrite, and the list
of rule breaches that would make a load fail (`violations`).
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundwise.functions.parse import amount_out_of_range, iso_timestamp, null_sentinel, parse_amount, truncate_text
from fundwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, HASH_WIDTH, NULL_SENTINELS, SOURCE_FIELDS, TEXT_WIDTHS
from fundwise.sources.pages import extra_fields, landed_records, page_carries, raw_field, text_field



RAW = "_raw_"
WHOLE = {*TEXT_WIDTHS, "disaster_number"}  # where a JSON number such as 12.0 counts as 12


@cache
def clean_value(column: str) -> Column:
    """Cleaned, typed value of one project column from its raw text `_raw_<column>`."""
    raw = F.col(RAW + column)
    if column == "disaster_number":
        return null_sentinel(raw).try_cast("int")
    if column in DATE_COLUMNS:
        return iso_timestamp(null_sentinel(raw))
    if column in AMOUNT_COLUMNS:
        return F.when(F.col(f"_carried_{column}"), F.coalesce(parse_amount(raw), F.lit(0).cast("decimal(18,2)")))
    if column == "hash_value":
        return null_sentinel(raw)
    return truncate_text(null_sentinel(raw), TEXT_WIDTHS[column])


def _breach(rule: str, column: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


@cache
def violations(with_malformed: bool = False) -> Column:
    """Rule breaches of a cleaned record that make a load fail, as
    array<struct<rule, column_name>>."""
    raw_dn = null_sentinel(F.col(RAW + "disaster_number"))
    checks = [
        _breach("null_key", "disaster_number", raw_dn.isNull()),
        _breach("null_key", "pw_number", F.col("pw_number").isNull()),
        _breach("too_long", "hash_value", F.coalesce(F.length("hash_value") > HASH_WIDTH, F.lit(False))),
        *[_breach("out_of_range", col, amount_out_of_range(F.col(RAW + col))) for col in AMOUNT_COLUMNS],
        _breach("bad_integer", "disaster_number", raw_dn.isNotNull() & F.col("disaster_number").isNull()),
    ]
    if with_malformed:
        checks.append(_breach("malformed_page", "body", F.col("malformed")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def clean(records: DataFrame, *, with_flags: bool = False, keep_malformed: bool = False) -> DataFrame:
    """Typed project columns for every landed record (see module docstring).

    `records` comes from `landed_records` (page_id, pos, rec, page_fields). With
    `with_flags`, `_carried_<column>`, `extra_fields` and `violations` are kept too.
    The raw text and page-carry flags are extracted in one projection and typed in
    the next, which keeps each expression small.
    """
    base_cols = [c for c in records.columns if c not in ("rec", "page_fields", "malformed")]
    has_malformed = "malformed" in records.columns
    raw = records.select(
        *base_cols,
        *(["malformed"] if has_malformed else []),
        *[(text_field if col in WHOLE else raw_field)(src).alias(RAW + col) for src, col in SOURCE_FIELDS.items()],
        *[page_carries(src).alias(f"_carried_{col}") for src, col in SOURCE_FIELDS.items()],
        *([extra_fields().alias("extra_fields")] if with_flags else []),
    )
    typed = raw.select(
        *base_cols,
        *(["malformed"] if has_malformed else []),
        *[F.col(RAW + c) for c in SOURCE_FIELDS.values()],
        *[F.col(f"_carried_{c}") for c in SOURCE_FIELDS.values()],
        *(["extra_fields"] if with_flags else []),
        *[clean_value(col).alias(col) for col in SOURCE_FIELDS.values()],
    )
    if not with_flags:
        return typed.select(*base_cols, *SOURCE_FIELDS.values())
    return typed.select(
        *base_cols,
        *(["malformed"] if keep_malformed else []),
        *SOURCE_FIELDS.values(),
        *[f"_carried_{c}" for c in SOURCE_FIELDS.values()],
        "extra_fields",
        violations(has_malformed).alias("violations"),
    )


def clean_records(pages: DataFrame) -> DataFrame:
    """One cleaned row per landed record (page_id, pos); a repeated page_id counts once."""
    cleaned = clean(landed_records(pages))
    return cleaned.select("page_id", "pos", *SOURCE_FIELDS.values()).dropDuplicates(["page_id", "pos"])


# -- the same rules as table-level operators over any DataFrame -------------------------

def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in `mapping`; others pass through, absent entries are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def coerce_timestamps(df: DataFrame, columns) -> DataFrame:
    """ISO 8601 text to UTC timestamp_ntz in the given columns (bad values become null)."""
    return df.withColumns({c: iso_timestamp(F.col(c).cast("string")) for c in columns if c in df.columns})


def coerce_amounts(df: DataFrame, columns, fill=0) -> DataFrame:
    """Numeric text to decimal(18,2) in the given columns; bad or missing values become `fill`."""
    fill_value = F.lit(fill).cast("decimal(18,2)")
    return df.withColumns(
        {c: F.coalesce(parse_amount(F.col(c).cast("string")), fill_value) for c in columns if c in df.columns}
    )


def normalize_nulls(df: DataFrame, sentinels=NULL_SENTINELS) -> DataFrame:
    """Exact sentinel strings become null in text columns, NaN becomes null in float columns."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out[f.name] = F.when(F.col(f.name).isin(*sentinels), F.lit(None).cast("string")).otherwise(F.col(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out[f.name] = F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
    return df.withColumns(out)


def truncate_strings(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Cut text columns to their widths in characters."""
    return df.withColumns({c: truncate_text(F.col(c), n) for c, n in limits.items() if c in df.columns})


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Keep the columns the target schema has (missing ones are not added) and name,
    sorted, the ones it lacks."""
    names = set(schema.fieldNames())
    return df.select(*[c for c in df.columns if c in names]), sorted(c for c in df.columns if c not in names)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast present columns to the schema's types (ANSI: a bad value raises)."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
