"""Reports on the landed pages and records, before they are merged.

Two ways keep a repeated page_id from counting twice without shuffling page
bodies: per-record reports drop copies on (key, page_id, pos) inside the key
shuffle they need anyway; per-page reports compute each page's figures map-side
(higher-order functions over the record array) and keep one row per page_id, so
only those small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.functions.fingerprint import map_fingerprint
from fundwise.functions.parse import iso_timestamp, null_sentinel, parse_amount
from fundwise.operators.cleaning import clean
from fundwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, KEY, NULL_SENTINELS, PAGE_SIZE, SOURCE_FIELDS, TEXT_WIDTHS
from fundwise.sources.pages import MAPPED_FIELDS, as_written, landed_records, parse_pages, raw_field, text_field, whole_text

COLUMN_SOURCE = {col: src for src, col in SOURCE_FIELDS.items()}


def record_key() -> list[Column]:
    """disasterNumber as an integer and pwNumber cut to its stored width, from `rec`."""
    return [
        text_field("disasterNumber").try_cast("int").alias("disaster_number"),
        F.substring(text_field("pwNumber"), 1, TEXT_WIDTHS["pw_number"]).alias("pw_number"),
    ]


def distinct_by_key(df: DataFrame) -> DataFrame:
    """Drop landed copies of records within the shuffle on the project key."""
    return df.repartition(*KEY).dropDuplicates([*KEY, "page_id", "pos"])


def keyed_records(pages: DataFrame, *extra: Column) -> DataFrame:
    recs = landed_records(pages)
    return distinct_by_key(recs.select("page_id", "pos", *record_key(), *extra))


def _arrival() -> Column:
    return F.struct("page_id", "pos")


def latest_per_key(pages: DataFrame) -> DataFrame:
    """Per record key: the last arriving record (page_id, pos) and how many arrived."""
    last = F.max(_arrival())
    return keyed_records(pages).groupBy(*KEY).agg(last.alias("_last"), F.count(F.lit(1)).alias("arrivals")).select(
        *KEY, F.col("_last.page_id").alias("page_id"), F.col("_last.pos").alias("pos"), "arrivals"
    )


def change_classification(pages: DataFrame, projects: DataFrame) -> DataFrame:
    """Per record key: insert or update of a stored project, arrivals, first and last page."""
    keys = keyed_records(pages).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("page_id").alias("first_page_id"),
        F.max("page_id").alias("last_page_id"),
    )
    stored = projects.select(*KEY).withColumn("_stored", F.lit(True))
    return keys.join(stored, list(KEY), "left").select(
        *KEY,
        F.when(F.col("_stored"), "update").otherwise("insert").alias("change"),
        "arrivals",
        "first_page_id",
        "last_page_id",
    )


def late_updates_report(pages: DataFrame, projects: DataFrame) -> DataFrame:
    """Records that will overwrite a stored project although their refresh time is older."""
    incoming = keyed_records(pages, iso_timestamp(null_sentinel(raw_field("lastRefresh"))).alias("incoming_refresh"))
    stored = projects.select(*KEY, F.col("last_refresh").alias("stored_refresh"))
    late = incoming.join(stored, list(KEY), "inner").where(F.col("incoming_refresh") < F.col("stored_refresh"))
    return late.select("page_id", "pos", *KEY, "incoming_refresh", "stored_refresh")


def conflicting_duplicates(pages: DataFrame) -> DataFrame:
    """Keys arriving more than once, with how many distinct amounts and statuses they carry."""
    rows = distinct_by_key(landed_records(pages).transform(clean_with_key))
    groups = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("arrivals"),
        (F.countDistinct("project_amount") + F.max(F.col("project_amount").isNull().cast("int"))).alias("distinct_amounts"),
        (F.countDistinct("project_status") + F.max(F.col("project_status").isNull().cast("int"))).alias("distinct_statuses"),
    )
    return groups.where(F.col("arrivals") >= 2).withColumn(
        "conflicting", (F.col("distinct_amounts") > 1) | (F.col("distinct_statuses") > 1)
    )


def clean_with_key(records: DataFrame) -> DataFrame:
    """Cleaned amount and status next to the record key (raw number, cut pwNumber)."""
    with_key = records.select("*", *record_key())
    typed = clean(with_key.withColumnRenamed("disaster_number", "_dn").withColumnRenamed("pw_number", "_pw"))
    return typed.select(
        "page_id", "pos", F.col("_dn").alias("disaster_number"), F.col("_pw").alias("pw_number"),
        "project_amount", "project_status",
    )


def hash_change_report(pages: DataFrame, projects: DataFrame) -> DataFrame:
    """Stored projects whose last incoming record carries a different source digest."""
    incoming = keyed_records(pages, null_sentinel(raw_field("hash")).alias("hash")).groupBy(*KEY).agg(
        F.max_by("hash", _arrival()).alias("incoming_hash")
    )
    stored = projects.select(*KEY, F.col("hash_value").alias("stored_hash"))
    joined = stored.join(incoming, list(KEY), "inner")
    return joined.select(
        *KEY, "stored_hash", "incoming_hash", (~F.col("stored_hash").eqNullSafe(F.col("incoming_hash"))).alias("changed")
    )


def key_truncation_collisions(pages: DataFrame) -> DataFrame:
    """Worksheet numbers that become one key when cut to 50 characters."""
    rows = keyed_records(pages, text_field("pwNumber").alias("raw_pw"))
    groups = rows.groupBy(*KEY).agg(
        F.countDistinct("raw_pw").alias("raw_values"), F.count(F.lit(1)).alias("records")
    )
    return groups.where(F.col("raw_values") >= 2)


def validate_records(pages: DataFrame) -> DataFrame:
    """Every rule breach of the cleaned records (one row per page_id, pos, rule, column).

    A body that is not JSON has no records to check; the load itself refuses such a page.
    """
    cleaned = clean(landed_records(pages), with_flags=True)
    breaches = cleaned.select("page_id", "pos", F.explode("violations").alias("v"))
    return breaches.select(
        "page_id", "pos", F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name")
    ).dropDuplicates()


def row_fingerprints(pages: DataFrame) -> DataFrame:
    """Per landed record: its key and an MD5 digest of the record as key-sorted JSON."""
    recs = landed_records(pages).select(
        "page_id", "pos", *record_key(), map_fingerprint(F.col("rec")).alias("fingerprint")
    )
    return recs.dropDuplicates(["page_id", "pos"])


# -- per page ----------------------------------------------------------------

def _record_key_struct(m: Column) -> Column:
    return F.struct(
        whole_text(F.try_element_at(m, F.lit("disasterNumber"))).try_cast("int").alias("disaster_number"),
        F.substring(whole_text(F.try_element_at(m, F.lit("pwNumber"))), 1, TEXT_WIDTHS["pw_number"]).alias("pw_number"),
    )


def page_summary(pages: DataFrame, *, with_keys: bool = False) -> DataFrame:
    """One row per distinct page_id: run, offset, landing time, copies, array presence
    and size; with `with_keys`, the record keys of the page (parsed once, map-side)."""
    extra = []
    if with_keys:
        extra = [F.coalesce(F.transform(F.col("records"), _record_key_struct), F.array()).alias("keys")]
    parsed = parse_pages(pages).select(
        "page_id", "run_id", "page_offset", "fetched_at",
        F.col("records").isNotNull().alias("has_array"), F.col("n_records").alias("records"), *extra,
    )
    return parsed.groupBy("page_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("page_offset").alias("page_offset"),
        F.first("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("copies"),
        F.first("has_array").alias("has_array"),
        F.first("records").alias("records"),
        *([F.first("keys").alias("keys")] if with_keys else []),
    )


def page_inventory(pages: DataFrame) -> DataFrame:
    """Per page_id: run, offset, landing time, copies, record count and whether it ends its run."""
    return page_summary(pages).select(
        "page_id", "run_id", "page_offset", "fetched_at", "copies", "has_array",
        F.col("records").cast("int").alias("records"), (F.col("records") < PAGE_SIZE).alias("is_last"),
    )


def run_summary(pages: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per logged run: landed pages, records, distinct keys, last offset and completeness."""
    per_page = page_summary(pages, with_keys=True)
    # One row per page key (or one row for a page without records); the page's own
    # figures count on its first row only, so one aggregation gives every measure.
    rows = per_page.select(
        "run_id", "page_id", "page_offset", "records", F.posexplode_outer("keys").alias("i", "k")
    )
    first = F.coalesce(F.col("i"), F.lit(0)) == 0
    per_run = rows.groupBy("run_id").agg(
        F.count_if(first).alias("pages"),
        F.sum(F.when(first, F.col("records"))).cast("long").alias("records"),
        F.max("page_offset").alias("max_offset"),
        (F.max_by(F.when(first, F.col("records")), F.when(first, F.col("page_offset"))) < PAGE_SIZE).alias("complete"),
        F.countDistinct("k.disaster_number", "k.pw_number").alias("distinct_keys"),
    )
    runs = run_log.select("run_id", "status", F.col("started_at").cast("timestamp_ntz").alias("started_at"))
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id", "status", "started_at",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        "max_offset", "complete",
    )


def _per_page_counts(pages: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Sum per-page figures over distinct page_ids (copies share their figures)."""
    parsed = parse_pages(pages).select("page_id", *[m.alias(n) for n, m in metrics.items()])
    once = parsed.groupBy("page_id").agg(*[F.first(n).alias(n) for n in metrics])
    return once


def _count(predicate) -> Column:
    return F.coalesce(F.size(F.filter(F.col("records"), predicate)), F.lit(0))


def _value(m: Column, field: str) -> Column:
    return as_written(F.try_element_at(m, F.lit(field)))


def _longer_than(src: str, width: int):
    return lambda m: F.length(_value(m, src)) > width


def _length_of(src: str):
    return lambda m: F.length(_value(m, src))


def truncated_text_report(pages: DataFrame) -> DataFrame:
    """Per text column: landed values longer than the stored width, and the longest."""
    metrics: dict[str, Column] = {}
    for col, width in TEXT_WIDTHS.items():
        src = COLUMN_SOURCE[col]
        metrics[f"cut_{col}"] = _count(_longer_than(src, width))
        metrics[f"max_{col}"] = F.array_max(F.transform(F.col("records"), _length_of(src)))
    once = _per_page_counts(pages, metrics)
    totals = once.agg(
        *[F.sum(f"cut_{c}").alias(f"cut_{c}") for c in TEXT_WIDTHS],
        *[F.max(f"max_{c}").alias(f"max_{c}") for c in TEXT_WIDTHS],
    )
    rows = totals.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"cut_{c}").cast("long").alias("values_cut"),
                     F.col(f"max_{c}").cast("int").alias("max_length"))
            for c in TEXT_WIDTHS
        ])).alias("r")
    ).select("r.*")
    return rows.where(F.col("values_cut") > 0)


FAULTS = ("absent", "json_null", "sentinel", "unparseable")


def dirty_value_profile(pages: DataFrame) -> DataFrame:
    """Per source field: absent, JSON-null, sentinel and unparseable values in landed records."""
    fields = [
        F.struct(F.lit(col).alias("column_name"), F.map_contains_key("rec", F.lit(src)).alias("present"), raw_field(src).alias("value"))
        for src, col in SOURCE_FIELDS.items()
    ]
    values = landed_records(pages).select("page_id", "pos", F.explode(F.array(*fields)).alias("f")).select("page_id", "pos", "f.*")
    value, column = F.col("value"), F.col("column_name")
    unparseable = (column.isin(*DATE_COLUMNS) & iso_timestamp(value).isNull()) | (column.isin(*AMOUNT_COLUMNS) & parse_amount(value).isNull())
    fault = (
        F.when(value.isNull(), F.when(F.col("present"), "json_null").otherwise("absent"))
        .when(value.isin(*NULL_SENTINELS), "sentinel")
        .when(unparseable, "unparseable")
    )
    per_page = values.withColumn("fault", fault).groupBy("page_id", "column_name").agg(
        (F.count("*") / (F.max("pos") + 1)).cast("bigint").alias("copies"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS]
    )
    found = per_page.groupBy("column_name").agg(*[F.sum(F.expr(f"{f} div copies")).alias(f) for f in FAULTS])
    names = pages.sparkSession.createDataFrame([(c,) for c in SOURCE_FIELDS.values()], "column_name string")
    return names.join(found, "column_name", "left").fillna(0)


def skipped_fields_report(pages: DataFrame) -> DataFrame:
    """Source fields the project table has no column for, with the records carrying them."""
    mapped = F.array(*[F.lit(f) for f in MAPPED_FIELDS])
    names = F.flatten(F.transform(
        F.col("records"),
        lambda m: F.filter(F.coalesce(F.map_keys(m), F.array().cast("array<string>")), lambda k: ~F.array_contains(mapped, k)),
    ))
    once = _per_page_counts(pages, {"names": F.coalesce(names, F.array().cast("array<string>"))})
    return once.select(F.explode("names").alias("field_name")).groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records")
    )
