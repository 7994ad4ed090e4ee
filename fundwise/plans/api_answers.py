"""Jobs over stored answers of the remote API, one row per request.

Answers have `run_id`, `top`, `skip`, `status` and `body`. Unlike a fetch, which stops at the
first error, these jobs look at every answer: `load_usable` takes what can be loaded and sets
the rest aside for repair, `unlisted_projects` compares whole listings with the stored table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwise.operators.cleaning import clean
from fundwise.plans.ingest import broadcast_budget, inspect_batch, merged_batch
from fundwise.schemas import KEY, PAGE_SIZE, PROJECT_SCHEMA, RECORD_ARRAY
from fundwise.sources.pages import landed_records, parse_pages


def answered_pages(responses: DataFrame) -> DataFrame:
    """Answers to requests for full pages; their `page_id` orders them by run, then offset."""
    return responses.where(F.col("top") == PAGE_SIZE).select(F.struct("run_id", "skip").alias("page_id"), "status", "body")


def load_usable(responses: DataFrame, projects: DataFrame, out_path: str, aside_path: str) -> None:
    """Write the project table after all usable records, and what was set aside.

    A page is set aside whole if its request failed or its body is no JSON object, a single
    record if it breaks a rule of the table. Neither counts for the columns that a page
    carries. The rows set aside hold `run_id`, `skip`, `pos` (null for a page), `reason` and
    the original `text`.
    """
    pages = answered_pages(responses)
    failed = pages.where("status >= 400")
    records = landed_records(pages.where("status < 400"), include_malformed=True).withColumn("original", F.col("rec"))
    checked = clean(records, with_flags=True, keep_malformed=True).select("page_id", "pos", "original", "malformed", "violations")
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        page = Window.partitionBy("page_id")  # at most PAGE_SIZE records
        carried = F.array_distinct(F.flatten(F.collect_set(F.map_keys("original")).over(page)))
        usable = checked.where(F.size("violations") == 0).select(
            "page_id", "pos", F.col("original").alias("rec"), F.lit(False).alias("malformed"), carried.alias("page_fields")
        )
        cleaned = clean(usable, with_flags=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            report = inspect_batch(cleaned)
            base = projects.select(*PROJECT_SCHEMA.fieldNames())
            with merged_batch(base, cleaned, report, broadcast_budget(projects.sparkSession)) as table:
                table.write.mode("error").parquet(out_path)
        finally:
            cleaned.unpersist()
        rules = F.array_join(F.transform("violations", lambda v: F.concat_ws(" ", v["rule"], v["column_name"])), ", ")
        reason = F.when(F.col("malformed"), "no JSON object").otherwise(rules)
        broken = checked.where(F.size("violations") > 0).select(
            "page_id", F.when(~F.col("malformed"), F.col("pos")).alias("pos"), reason.alias("reason")
        )
        whole = F.expr(f"get_json_object(body, concat('$.{RECORD_ARRAY}[', pos, ']'))")
        aside = broken.join(pages.select("page_id", "body"), "page_id").select("page_id", "pos", "reason", F.coalesce(whole, "body").alias("text"))
        errors = failed.select("page_id", F.lit(None).cast("int").alias("pos"), F.concat(F.lit("HTTP "), "status").alias("reason"), F.col("body").alias("text"))
        aside.unionByName(errors).select("page_id.*", "pos", "reason", "text").write.mode("error").parquet(aside_path)
    finally:
        checked.unpersist()


def unlisted_projects(responses: DataFrame, projects: DataFrame) -> DataFrame:
    """Stored projects that the latest complete listing of the source lacks.

    A run lists everything if all its pages up to the first one without records were
    answered; a shorter page doesn't end it. `last_listed_run` is the latest such run that
    has the project.
    """
    pages = answered_pages(responses).where("status < 400")
    parsed = parse_pages(pages).where("not malformed").select("page_id.*", "n_records")
    runs = parsed.groupBy("run_id").agg(F.min(F.when(F.col("n_records") == 0, F.col("skip"))).alias("end"))
    whole = parsed.join(runs, "run_id").where((F.col("skip") < F.col("end")) & (F.col("skip") % PAGE_SIZE == 0)).groupBy("run_id").agg(
        F.count("*").alias("pages"), F.first("end").alias("end")
    )
    complete = runs.where("end = 0").select("run_id", "end").unionByName(whole.where(F.col("pages") * PAGE_SIZE == F.col("end")).select("run_id", "end"))
    records = clean(landed_records(pages), with_flags=True).where(F.col("disaster_number").isNotNull() & F.col("pw_number").isNotNull())
    listed = records.select("page_id.*", *KEY).join(complete, "run_id").where(F.col("skip") < F.col("end"))
    last = listed.groupBy(*KEY).agg(F.max("run_id").alias("last_listed_run"))
    latest = complete.agg(F.max("run_id").alias("latest")).where("latest is not null")  # a single row, or none
    found = projects.select(*KEY, "project_amount").join(last, list(KEY), "left").join(F.broadcast(latest))
    return found.where("last_listed_run is null or last_listed_run < latest").select(*KEY, "last_listed_run", "project_amount")
