"""Landed API pages: envelope parsing and record unnesting.

A landed page is a row `(page_id, run_id, page_offset, fetched_at, body)` whose body
is the API's JSON envelope with the records in an array under RECORD_ARRAY. Bodies
are parsed once per page with `from_json` into `array<map<string,string>>`: a map
keeps the difference between a field that is absent and one that is JSON null. Numbers
are put in quotes behind NUMBER_MARK first, so they keep their digits as written and
stay distinct from text. Everything stays JVM-side.

Copies of a page (the same page_id landed twice) are byte-identical. Operators
that need each page once either deduplicate on `(page_id, pos)` together with a
shuffle they already make, or compute per-page figures first and keep one per
page_id, so whole bodies are never shuffled just to drop copies.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.schemas import RECORD_ARRAY, SOURCE_FIELDS

ENVELOPE_SCHEMA = f"struct<{RECORD_ARRAY}: array<map<string,string>>, _corrupt_record: string>"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Stands before the digits of a JSON number in record maps; a private-use character.
NUMBER_MARK = "\ue000"
# Whatever is no number (whole strings are stepped over), then a number as JSON allows it.
# Anything else, such as 01 or 1.2.3, ends the matches and is left for the parser to refuse.
_NUMBERS = r'\G((?:[^"\d\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+\-]?+\d++)?+)(?=[\s,\]}]|$)'

MAPPED_FIELDS = tuple(SOURCE_FIELDS)


def _mapped_array() -> Column:
    return F.array(*[F.lit(f) for f in MAPPED_FIELDS])


def spread(pages: DataFrame) -> DataFrame:
    """Give the CPU-heavy JSON parse at least one task per core.

    Page tables are small on disk (compressed text) but expensive to parse; a file
    with a single row group is read by one task. When the scan yields fewer than
    half as many partitions as the cluster has cores, pages are hash-partitioned on
    page_id first; inputs with more splits are left alone, so a large landing area
    is never shuffled just for this.
    """
    target = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() * 2 <= target:
        return pages.repartition(target, "page_id")
    return pages


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `records` (the record array, null when absent), `page_fields` (field names any
    record on the page carries), `n_records` and `malformed` (body is not a JSON object)."""
    pages = spread(pages)
    body = F.regexp_replace("body", _NUMBERS, f'$1"{NUMBER_MARK}$2"')
    env = F.from_json(body, ENVELOPE_SCHEMA, _PARSE_OPTIONS)
    # Of a repeated field name, the last value counts (the session's map setting).
    records = F.transform(env.getField(RECORD_ARRAY), lambda m: F.map_from_entries(F.map_entries(m)))
    fields = F.array_distinct(F.flatten(F.transform("records", lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>")))))
    return (
        pages.withColumn("_env", env)
        .withColumn("records", records)
        .withColumn("malformed", F.col("_env").getField("_corrupt_record").isNotNull() | F.col("_env").isNull() | ~F.col("body").rlike(r"^\s*\{"))
        .withColumn("page_fields", F.coalesce(fields, F.array().cast("array<string>")))
        .withColumn("n_records", F.when(F.col("records").isNull(), 0).otherwise(F.size(F.col("records"))).cast("int"))
        .drop("_env")
    )


def landed_records(
    pages: DataFrame, *, keep: tuple[str, ...] = ("page_id",), include_malformed: bool = False
) -> DataFrame:
    """One row per array element of every landed row: `keep` columns, `pos` (0-based),
    `rec` (field -> text map) and `page_fields` of its page. Copies are not removed.

    With `include_malformed`, a body that is not JSON yields one row with a null `rec`
    and `malformed` true, so a load can refuse it instead of reading it as empty."""
    parsed = parse_pages(pages)
    records = F.col("records")
    extra = []
    if include_malformed:
        records = F.when(F.col("malformed"), F.array(F.lit(None).cast("map<string,string>"))).otherwise(records)
        extra = ["malformed"]
    return parsed.select(
        *keep,
        *extra,
        "page_fields",
        F.posexplode(records).alias("pos", "rec"),
    ).withColumn("pos", F.col("pos").cast("int"))


def as_written(value: Column) -> Column:
    """A value of a record map as the page writes it, without NUMBER_MARK."""
    return F.ltrim(value, F.lit(NUMBER_MARK))


@cache
def raw_field(field: str) -> Column:
    """Text of a source field of `rec`; null when absent or JSON null."""
    return as_written(F.try_element_at(F.col("rec"), F.lit(field)))


def whole_text(value: Column) -> Column:
    """A value of a record map for a text column: a whole JSON number becomes integer text."""
    number = as_written(value)
    whole = F.when(value.startswith(NUMBER_MARK) & number.rlike("[.eE]"), number.try_cast("decimal(38,6)"))
    return F.when(whole == F.floor(whole), whole.cast("decimal(38,0)").cast("string")).otherwise(number)


@cache
def text_field(field: str) -> Column:
    """A source field of `rec` as `whole_text`."""
    return whole_text(F.try_element_at(F.col("rec"), F.lit(field)))


@cache
def has_field(field: str) -> Column:
    return F.map_contains_key(F.coalesce(F.col("rec"), F.create_map().cast("map<string,string>")), F.lit(field))


@cache
def page_carries(field: str) -> Column:
    return F.array_contains(F.col("page_fields"), F.lit(field))


@cache
def extra_fields() -> Column:
    """Sorted names of the record's fields that the project table has no column for."""
    keys = F.coalesce(F.map_keys(F.col("rec")), F.array().cast("array<string>"))
    return F.array_sort(F.filter(keys, lambda k: ~F.array_contains(_mapped_array(), k)))


def unnest_records(pages: DataFrame) -> DataFrame:
    """Raw records, renamed but untyped: page_id, pos, the 25 mapped fields as text, and
    `extra_fields`. A repeated page_id yields its records once."""
    recs = landed_records(pages)
    out = recs.select(
        "page_id",
        "pos",
        *[raw_field(src).alias(col) for src, col in SOURCE_FIELDS.items()],
        extra_fields().alias("extra_fields"),
    )
    return out.dropDuplicates(["page_id", "pos"])
