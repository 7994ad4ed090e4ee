"""Analytic reports over the project table and the facts.

Each report is one declarative plan: grouped aggregates with map-side partial
aggregation, windows only over already aggregated rows (a handful per group),
broadcasts only of the bounded dimensions. Money sums are decimal(28,2) and null
when a group has no amount; shares and ratios are doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwise.operators.aggregates import amount_band, exact_average
from fundwise.operators.enrich import with_calendar, with_location
from fundwise.operators.quantiles import exact_percentiles
from fundwise.plans.dimensions import CALENDAR_START, calendar_end
from fundwise.plans.facts import samples_rows
from fundwise.schemas import LARGE_ABOVE, MEDIUM_BELOW, PROJECT_COLUMNS, SMALL_BELOW



def _amount() -> Column:
    return F.col("project_amount")


def money_sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("decimal(28,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def band(amount: Column | None = None) -> Column:
    return amount_band(_amount() if amount is None else amount, SMALL_BELOW, MEDIUM_BELOW)


def padded(c: Column) -> Column:
    return F.rpad(c, 9, " ")


# -- per dimension ---------------------------------------------------------

def funding_by_state(projects: DataFrame) -> DataFrame:
    """Projects, disasters, funding, federal share, mitigation and large projects per state code."""
    return projects.groupBy("state_abbreviation").agg(
        F.count(F.lit(1)).alias("projects"),
        F.countDistinct("disaster_number").alias("disasters"),
        money_sum("project_amount").alias("total_funding"),
        money_sum("federal_share_obligated").alias("total_federal_share"),
        money_sum("mitigation_amount").alias("total_mitigation"),
        F.count_if(_amount() > F.lit(LARGE_ABOVE)).alias("large_projects"),
    )


def funding_by_disaster(projects: DataFrame) -> DataFrame:
    """Per disaster: first declaration, most frequent incident type, states, projects, funding, largest amount."""
    return projects.groupBy("disaster_number").agg(
        F.min("declaration_date").alias("declaration_date"),
        F.mode("incident_type", deterministic=True).alias("incident_type"),
        F.countDistinct("state_abbreviation").alias("states"),
        F.count(F.lit(1)).alias("projects"),
        money_sum("project_amount").alias("total_funding"),
        F.max("project_amount").alias("max_project_amount"),
    )


def funding_by_region(projects: DataFrame, locations: DataFrame) -> DataFrame:
    """Projects, funded projects, funding and disasters per census region and division (unknown states: null)."""
    located = with_location(projects.select("state_abbreviation", "disaster_number", "project_amount"), locations)
    return located.groupBy("region", "division").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count("project_amount").alias("funded_projects"),
        money_sum("project_amount").alias("total_funding"),
        F.countDistinct("disaster_number").alias("disasters"),
    )


def funding_by_month(projects: DataFrame) -> DataFrame:
    """Projects, funding and disasters per year and month of declaration (null dates in one row)."""
    d = F.col("declaration_date")
    return (
        projects.select(
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            padded(F.date_format(d, "MMMM")).alias("month_name"),
            "project_amount",
            "disaster_number",
        )
        .groupBy("year", "month", "month_name")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            money_sum("project_amount").alias("total_funding"),
            F.countDistinct("disaster_number").alias("disasters"),
        )
    )


def funding_by_weekday(projects: DataFrame) -> DataFrame:
    """Projects and funding per day of week of declaration, with the weekend flag."""
    d = F.col("declaration_date")
    dow = (F.dayofweek(d) - 1).alias("day_of_week")
    return (
        projects.where(d.isNotNull())
        .select(dow, padded(F.date_format(d, "EEEE")).alias("day_name"), "project_amount")
        .groupBy("day_of_week", "day_name")
        .agg(F.count(F.lit(1)).alias("projects"), money_sum("project_amount").alias("total_funding"))
        .select("day_of_week", "day_name", F.col("day_of_week").isin(0, 6).alias("is_weekend"), "projects", "total_funding")
    )


def damage_category_breakdown(projects: DataFrame) -> DataFrame:
    """Projects and funding per disaster and damage code, with the code's share of the disaster."""
    groups = projects.groupBy("disaster_number", "damage_category_code").agg(
        F.count(F.lit(1)).alias("projects"), money_sum("project_amount").alias("total_funding")
    )
    # The window runs over aggregated rows: one per damage code of a disaster.
    disaster_total = F.sum("total_funding").over(Window.partitionBy("disaster_number"))
    return groups.withColumn("share_of_disaster", ratio(F.col("total_funding"), disaster_total))


def applicant_funding(projects: DataFrame) -> DataFrame:
    """Per applicant: projects, disasters, states, funding and the obligation date span."""
    return (
        projects.where(F.col("applicant_id").isNotNull())
        .groupBy("applicant_id")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.countDistinct("disaster_number").alias("disasters"),
            F.countDistinct("state_abbreviation").alias("states"),
            money_sum("project_amount").alias("total_funding"),
            F.min("first_obligation_date").alias("first_obligation"),
            F.max("last_obligation_date").alias("last_obligation"),
        )
    )


def county_funding(projects: DataFrame) -> DataFrame:
    """Projects, funding and distinct county names per state and county code."""
    return projects.groupBy("state_abbreviation", "county_code").agg(
        F.count(F.lit(1)).alias("projects"),
        money_sum("project_amount").alias("total_funding"),
        F.countDistinct("county").alias("county_names"),
    )


def workflow_breakdown(projects: DataFrame) -> DataFrame:
    """Projects, funding and disasters per project status and process step."""
    return projects.groupBy("project_status", "project_process_step").agg(
        F.count(F.lit(1)).alias("projects"),
        money_sum("project_amount").alias("total_funding"),
        F.countDistinct("disaster_number").alias("disasters"),
    )


def incident_type_by_year(projects: DataFrame) -> DataFrame:
    """Disasters, projects, funding and funding per disaster per incident type and declaration year."""
    groups = projects.groupBy("incident_type", F.year("declaration_date").alias("year")).agg(
        F.countDistinct("disaster_number").alias("disasters"),
        F.count(F.lit(1)).alias("projects"),
        money_sum("project_amount").alias("total_funding"),
    )
    return groups.withColumn(
        "avg_funding_per_disaster",
        exact_average(F.col("total_funding"), F.col("disasters")).cast("decimal(28,2)"),
    )


def mitigation_by_incident(projects: DataFrame) -> DataFrame:
    """Mitigation funding per incident type and its share of project funding."""
    groups = projects.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("mitigation_amount") > 0).alias("with_mitigation"),
        money_sum("mitigation_amount").alias("mitigation"),
        money_sum("project_amount").alias("_funding"),
    )
    return groups.withColumn("mitigation_share", ratio(F.col("mitigation"), F.col("_funding"))).drop("_funding")


def federal_share_by_disaster(projects: DataFrame) -> DataFrame:
    """Obligated and federal-share totals per disaster and their ratio, with mitigation."""
    groups = projects.groupBy("disaster_number").agg(
        money_sum("total_obligated").alias("total_obligated"),
        money_sum("federal_share_obligated").alias("federal_share"),
        money_sum("mitigation_amount").alias("mitigation"),
    )
    return groups.select(
        "disaster_number",
        "total_obligated",
        "federal_share",
        ratio(F.col("federal_share"), F.col("total_obligated")).alias("federal_ratio"),
        "mitigation",
    )


# -- amounts and bands -----------------------------------------------------

def size_label_mismatch(projects: DataFrame) -> DataFrame:
    """Funded projects whose source size label differs from their amount band."""
    funded = projects.where(_amount().isNotNull()).select(
        "disaster_number", "pw_number", "project_size", "project_amount", band().alias("amount_category")
    )
    return funded.where(~F.col("project_size").eqNullSafe(F.col("amount_category")))


def large_project_share(projects: DataFrame) -> DataFrame:
    """Per state: funded projects, those above 100,000.00, their share and their funding."""
    large = _amount() > F.lit(LARGE_ABOVE)
    groups = projects.where(_amount().isNotNull()).groupBy("state_abbreviation").agg(
        F.count(F.lit(1)).alias("funded_projects"),
        F.count_if(large).alias("large_projects"),
        money_sum(F.when(large, _amount())).alias("large_funding"),
    )
    return groups.select(
        "state_abbreviation",
        "funded_projects",
        "large_projects",
        ratio(F.col("large_projects"), F.col("funded_projects")).alias("large_share"),
        "large_funding",
    )


def amount_band_distribution(projects: DataFrame) -> DataFrame:
    """Projects and funding per state and amount band."""
    return (
        projects.where(_amount().isNotNull())
        .groupBy("state_abbreviation", band().alias("amount_category"))
        .agg(F.count(F.lit(1)).alias("projects"), money_sum("project_amount").alias("total_funding"))
    )


def deobligation_report(projects: DataFrame) -> DataFrame:
    """Per disaster and state with money taken back: such projects, their sum and net funding."""
    negative = _amount() < 0
    groups = projects.groupBy("disaster_number", "state_abbreviation").agg(
        F.count_if(negative).alias("deobligated_projects"),
        money_sum(F.when(negative, _amount())).alias("deobligated"),
        money_sum("project_amount").alias("net_funding"),
    )
    return groups.where(F.col("deobligated_projects") > 0)


def amount_percentiles_by_state(projects: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per state (skew-safe)."""
    pct = exact_percentiles(projects, "state_abbreviation", "project_amount", (0.5, 0.9), ("p50", "p90"))
    return pct.select("state_abbreviation", F.col("n").alias("funded_projects"), "p50", "p90")


# -- time ------------------------------------------------------------------

def obligation_lag(projects: DataFrame) -> DataFrame:
    """Per disaster: days from declaration to first obligation (count, min, max, mean, over a year)."""
    lag = F.datediff(F.to_date("first_obligation_date"), F.to_date("declaration_date"))
    rows = projects.where(F.col("first_obligation_date").isNotNull() & F.col("declaration_date").isNotNull())
    return rows.select("disaster_number", lag.alias("lag")).groupBy("disaster_number").agg(
        F.count(F.lit(1)).alias("projects"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.count_if(F.col("lag") > 365).alias("over_year"),
    )


def cumulative_funding_by_disaster(projects: DataFrame) -> DataFrame:
    """Per disaster and first-obligation day: projects, funding and running funding."""
    days = (
        projects.where(F.col("first_obligation_date").isNotNull() & _amount().isNotNull())
        .groupBy("disaster_number", F.to_date("first_obligation_date").alias("obligation_day"))
        .agg(F.count(F.lit(1)).alias("day_projects"), money_sum("project_amount").alias("day_funding"))
    )
    # One row per disaster and day: the running window covers days, not projects.
    running = Window.partitionBy("disaster_number").orderBy("obligation_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_funding", F.sum("day_funding").over(running).cast("decimal(38,2)"))


def yearly_state_funding(projects: DataFrame) -> DataFrame:
    """Funding per state and obligation year beside the previous calendar year's."""
    years = (
        projects.where(F.col("first_obligation_date").isNotNull() & _amount().isNotNull())
        .groupBy("state_abbreviation", F.year("first_obligation_date").alias("year"))
        .agg(money_sum("project_amount").alias("funding"))
    )
    w = Window.partitionBy("state_abbreviation").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_funding = F.lag("funding").over(w)
    prior = F.when(prev_year == F.col("year") - 1, prev_funding)
    return years.withColumn("prior_funding", prior).withColumn(
        "change", (F.col("funding") - F.col("prior_funding")).cast("decimal(29,2)")
    )


def quarterly_obligations(projects: DataFrame) -> DataFrame:
    """Projects, obligated and federal-share totals per quarter of first obligation."""
    d = F.col("first_obligation_date")
    return (
        projects.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("projects"),
            money_sum("total_obligated").alias("obligated"),
            money_sum("federal_share_obligated").alias("federal_share"),
        )
    )


def calendar_coverage_gaps(projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Projects whose declaration day is null or outside the calendar, by reason."""
    day = F.to_date("declaration_date")
    reason = (
        F.when(F.col("declaration_date").isNull(), "null_date")
        .when(day < F.lit(CALENDAR_START), "before_calendar")
        .when(day > F.lit(calendar_end(as_of)), "after_calendar")
    )
    return (
        projects.select(reason.alias("reason"), "declaration_date")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.min("declaration_date").alias("earliest"),
            F.max("declaration_date").alias("latest"),
        )
    )


# -- ranks and top-k ---------------------------------------------------------

def disaster_rank_in_state(projects: DataFrame) -> DataFrame:
    """Disasters ranked by funding within each state (ties share a rank)."""
    totals = (
        projects.where(F.col("state_abbreviation").isNotNull())
        .groupBy("state_abbreviation", "disaster_number")
        .agg(F.coalesce(money_sum("project_amount"), F.lit(0).cast("decimal(28,2)")).alias("total_funding"))
    )
    # Ranked over aggregated rows: one per disaster of a state.
    w = Window.partitionBy("state_abbreviation").orderBy(F.col("total_funding").desc())
    return totals.withColumn("funding_rank", F.rank().over(w).cast("int"))


def top_projects_per_state(projects: DataFrame, k: int) -> DataFrame:
    """k largest funded projects per state; the row_number filter is planned as a
    per-partition group limit before the shuffle, so a hot state sends only k rows
    per map task."""
    rows = projects.where(_amount().isNotNull() & F.col("state_abbreviation").isNotNull()).select(
        "state_abbreviation", "disaster_number", "pw_number", "project_amount", "application_title"
    )
    w = Window.partitionBy("state_abbreviation").orderBy(
        F.col("project_amount").desc(), F.col("disaster_number").asc(), F.col("pw_number").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "state_abbreviation", F.col("rank").cast("int"), "disaster_number", "pw_number", "project_amount", "application_title"
    )


def top_projects(samples: DataFrame, k: int) -> DataFrame:
    """k largest rows of the project fact (ties to the smaller project_id), ranked 1..k."""
    top = samples.orderBy(F.col("project_amount").desc(), F.col("project_id").asc()).limit(k)
    # At most k rows: numbering them needs no partitioning.
    w = Window.orderBy(F.col("project_amount").desc(), F.col("project_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_projects_from_table(projects: DataFrame, run_ts: dt.datetime, k: int) -> DataFrame:
    """The k largest rows of the project fact, computed without building the fact.

    A per-partition top-k finds the k rows (ties to the smaller key, which is what
    the smaller project_id means); each row's project_id is 1 plus the number of
    funded rows with a smaller (disaster_number, pw_number), counted for all k rows
    in one aggregation. Two scans and no sort of the whole table; only the k keys
    reach the driver.
    """
    funded = projects.where(_amount().isNotNull())
    top = (
        funded.orderBy(F.col("project_amount").desc(), "disaster_number", "pw_number")
        .limit(k)
        .select("disaster_number", "pw_number")
        .collect()
    )
    d, p = F.col("disaster_number"), F.col("pw_number")
    before = [
        F.count_if((d < F.lit(r.disaster_number)) | ((d == F.lit(r.disaster_number)) & (p < F.lit(r.pw_number))))
        for r in top
    ]
    counts = funded.agg(*[c.alias(f"c{i}") for i, c in enumerate(before)]).first() if top else None
    ids = funded.sparkSession.createDataFrame(
        [(r.disaster_number, r.pw_number, int(counts[f"c{i}"]) + 1) for i, r in enumerate(top)],
        "disaster_number int, pw_number string, project_id long",
    )
    rows = funded.join(F.broadcast(ids), ["disaster_number", "pw_number"])
    return top_projects(samples_rows(rows, run_ts, keep=("project_id",)), k)


# -- states and dimensions -------------------------------------------------

def unknown_state_report(projects: DataFrame, locations: DataFrame) -> DataFrame:
    """State codes missing from the location dimension, with their volume."""
    codes = locations.select(F.col("state").alias("_code"))
    unknown = projects.join(F.broadcast(codes), projects["state_abbreviation"] == F.col("_code"), "left_anti")
    return unknown.groupBy("state_abbreviation").agg(
        F.count(F.lit(1)).alias("projects"),
        F.countDistinct("disaster_number").alias("disasters"),
        money_sum("project_amount").alias("total_funding"),
    )


def metrics_with_location(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """The metrics fact with census region and division of each state."""
    return with_location(metrics, locations)


CALENDAR_COLUMNS = ["date_key", "year", "quarter", "month", "month_name", "day_of_week", "is_weekend", "week_of_year"]


def samples_with_calendar(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    """The project fact with calendar attributes of each declaration day."""
    return with_calendar(samples, calendar, "declaration_date", CALENDAR_COLUMNS)


# -- table profile and lookups -----------------------------------------------

def null_profile(projects: DataFrame) -> DataFrame:
    """Null count of every column, from one pass over the table."""
    counts = projects.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in PROJECT_COLUMNS]
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in PROJECT_COLUMNS])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("s.nulls").alias("nulls"),
        F.when(F.col("_rows") > 0, F.col("s.nulls") / F.col("_rows")).cast("double").alias("null_share"),
    )


def project_lookup(
    projects: DataFrame,
    disaster: int | None = None,
    state: str | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rows of one disaster, one state and/or declared in [start, end); omitted filters nothing.

    The predicates are plain comparisons, so they reach the Parquet scan (and skip
    row groups of a table clustered by these columns)."""
    cond = F.lit(True)
    if disaster is not None:
        cond = cond & (F.col("disaster_number") == F.lit(disaster))
    if state is not None:
        cond = cond & (F.col("state_abbreviation") == F.lit(state))
    if start is not None:
        cond = cond & (F.col("declaration_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("declaration_date") < F.lit(end).cast("timestamp_ntz"))
    return projects.where(cond)


PERIOD_DAYS = 90


def projected_final_funding(projects: DataFrame, as_of: dt.date) -> DataFrame:
    """What each disaster will have cost in the end, by how funding of older ones grew.

    A disaster's age counts whole periods of PERIOD_DAYS since its first declaration. Its
    funding so far is multiplied by the growth that older disasters saw in each later period
    (chain ladder).
    """
    disaster = "disaster_number"
    starts = projects.groupBy(disaster).agg(F.to_date(F.min("declaration_date")).alias("start"))
    age = F.floor(F.datediff(F.lit(as_of), "start") / PERIOD_DAYS).cast("int")
    starts = starts.withColumn("age", age).where("age >= 1")
    obligated = projects.groupBy(disaster, F.to_date("first_obligation_date").alias("day")).agg(F.sum("total_obligated").alias("amount"))
    # An amount counts from the end of the period in which it was obligated.
    counted = F.greatest(F.floor(F.datediff("day", "start") / PERIOD_DAYS) + 1, F.lit(1)).cast("int")
    steps = obligated.where("day is not null").join(starts, disaster).groupBy(disaster, counted.alias("k")).agg(F.sum("amount").alias("amount"))
    curve = starts.select(disaster, "age", F.explode(F.sequence(F.lit(1), "age")).alias("k")).join(steps, [disaster, "k"], "left")
    so_far = Window.partitionBy(disaster).orderBy("k")
    curve = curve.withColumn("total", F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(28,2)"))
    curve = curve.withColumn("next", F.lead("total").over(so_far))
    grown = curve.where("next is not null").groupBy("k").agg(F.sum("total").alias("before"), F.sum("next").alias("after"))
    ratio = F.when(F.col("before") > 0, F.col("after").cast("double") / F.col("before").cast("double")).otherwise(1.0)
    # One row per period, so a few hundred at most.
    later = Window.orderBy(F.desc("k"))
    factors = grown.select(F.col("k").alias("age"), F.product(ratio).over(later).alias("factor"))
    return curve.where("k = age").join(factors, "age", "left").select(
        disaster, F.col("age").alias("age_periods"), F.col("total").alias("obligated"),
        (F.col("total").cast("double") * F.coalesce("factor", F.lit(1.0))).alias("projected"),
    )


# -- approximate -------------------------------------------------------------

def approx_distinct_applicants(projects: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct applicants per state from mergeable HLL sketches: exact while a sketch
    is in its small-cardinality list mode, about 0.8% relative error beyond. Ids are
    prefixed, since sketches skip empty text."""
    return projects.groupBy("state_abbreviation").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "applicant_id"), lg_config_k)).alias("applicants"),
        F.count(F.lit(1)).alias("projects"),
    )


def approx_amount_quantiles(projects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per disaster from bounded-size quantile summaries
    (rank error at most n / accuracy)."""
    q = F.percentile_approx("project_amount", [0.5, 0.9], accuracy)
    return (
        projects.where(_amount().isNotNull())
        .groupBy("disaster_number")
        .agg(F.count(F.lit(1)).alias("funded_projects"), q.alias("_q"))
        .select(
            "disaster_number",
            "funded_projects",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def approx_funding_by_state(projects: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Totals per state estimated from a sample of projects.

    A hash of the project's key and the seed decides, so the sample does not depend on
    how the input is split."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    place = F.pmod(F.xxhash64("disaster_number", "pw_number", F.lit(seed)), F.lit(1_000_000_000))
    kept = projects.where(place < int(fraction * 1_000_000_000))
    return kept.groupBy("state_abbreviation").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_projects"),
        (F.sum("project_amount").cast("double") / F.lit(fraction)).alias("est_funding"),
    )
