"""Reports without a SQL statement: dimension joins, approximations, layouts, inserts."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundwise import config, jobs
from fundwise.plans import reports
from fundwise.plans.facts import disaster_metrics, project_samples
from fundwise.plans.layout import write_clustered_tables
from fundwise.schemas import PROJECT_COLUMNS
from tests import brute_force
from tests.compare import assert_same

RUN_TS = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def projects(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "project_base.parquet"))


@pytest.fixture(scope="module")
def rows(projects):
    return [r.asDict() for r in projects.collect()]


def test_approx_distinct_applicants(projects, rows):
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        counts[r["state_abbreviation"]] += 1
        if r["applicant_id"] is not None:
            exact[r["state_abbreviation"]].add(r["applicant_id"])
    for r in reports.approx_distinct_applicants(projects).collect():
        n = len(exact[r.state_abbreviation])
        assert r.projects == counts[r.state_abbreviation]
        assert r.applicants == n if n < 100 else abs(r.applicants - n) <= 0.05 * n


def test_approx_amount_quantiles(projects, rows):
    groups = defaultdict(list)
    for r in rows:
        if r["project_amount"] is not None:
            groups[r["disaster_number"]].append(r["project_amount"])
    for r in reports.approx_amount_quantiles(projects).collect():
        values = sorted(groups[r.disaster_number])
        n = len(values)
        assert r.funded_projects == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(p * n))
            lo, hi = values[max(0, target - 1 - tol)], values[min(n - 1, target - 1 + tol)]
            assert lo <= got <= hi


def test_approx_funding_by_state_is_repeatable_and_close(spark, data_root):
    base = spark.read.parquet(os.path.join(data_root, "sf0.1", "project_base.parquet"))
    a = reports.approx_funding_by_state(base, 0.25, 7).collect()
    b = reports.approx_funding_by_state(base, 0.25, 7).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    truth = {r.state_abbreviation: r["count"] for r in base.groupBy("state_abbreviation").count().collect()}
    for r in a:
        if 0.25 * truth[r.state_abbreviation] >= 1000:
            assert abs(r.est_projects - truth[r.state_abbreviation]) <= 0.1 * truth[r.state_abbreviation]
    with pytest.raises(ValueError):
        reports.approx_funding_by_state(base, 0.0, 1)


def test_clustered_tables_read_the_same(spark, projects):
    root = config.scratch_path(spark, "test-clustered")
    metrics, samples = disaster_metrics(projects, RUN_TS), project_samples(projects, RUN_TS)
    paths = write_clustered_tables(projects, metrics, samples, root, num_partitions=4)
    stored = spark.read.parquet(paths["public_assistance_projects"])
    assert stored.exceptAll(projects).count() == 0 and projects.exceptAll(stored).count() == 0
    for cond in ["disaster_number = 2196", "state_abbreviation = 'VA'",
                 "declaration_date >= '2010-01-01' and declaration_date < '2011-01-01'"]:
        assert stored.where(cond).exceptAll(projects.where(cond)).count() == 0
        assert projects.where(cond).exceptAll(stored.where(cond)).count() == 0
    # Clustering lets a disaster filter touch few files (Parquet min/max statistics).
    files = stored.select(F.input_file_name()).distinct().count()
    hit = stored.where("disaster_number = 2196").select(F.input_file_name()).distinct().count()
    assert files == 4 and hit <= 2
    m = spark.read.parquet(paths["fact_disaster_metrics"])
    assert m.where("disaster_number = 2196 and state_abbreviation = 'VA'").count() == \
        metrics.where("disaster_number = 2196 and state_abbreviation = 'VA'").count()
    s = spark.read.parquet(paths["fact_project_samples"])
    top = [r.project_amount for r in s.orderBy(F.col("project_amount").desc()).limit(5).collect()]
    assert top == sorted((r.project_amount for r in samples.collect()), reverse=True)[:5]


def test_insert_missing_and_full_reload(spark, sf0001):
    base = spark.read.parquet(os.path.join(sf0001, "project_base.parquet"))
    base_rows = [r.asDict() for r in base.collect()]
    page_rows = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "pa_pages.parquet")).collect()]
    stored = {(r["disaster_number"], r["pw_number"]) for r in base_rows}
    added = {}
    for _, _, rec, _ in brute_force.landed(page_rows):
        key = (rec["disaster_number"], rec["pw_number"])
        if key not in stored and key not in added:
            added[key] = dict(rec, created_at=None, updated_at=None)
    got = [r.asDict() for r in jobs.insert_missing(spark, sf0001).collect()]
    assert_same(got, base_rows + list(added.values()), list(PROJECT_COLUMNS))
    reloaded = [r.asDict() for r in jobs.full_reload(spark, sf0001).collect()]
    assert_same(reloaded, brute_force.fold([], page_rows), list(PROJECT_COLUMNS))


def test_exact_percentiles_match_nearest_rank(projects, rows):
    groups = defaultdict(list)
    for r in rows:
        if r["project_amount"] is not None:
            groups[r["state_abbreviation"]].append(r["project_amount"])
    for r in reports.amount_percentiles_by_state(projects).collect():
        v = sorted(groups[r.state_abbreviation])
        assert r.funded_projects == len(v)
        assert r.p50 == v[max(1, math.ceil(0.5 * len(v))) - 1]
        assert r.p90 == v[max(1, math.ceil(0.9 * len(v))) - 1]


def test_direct_top_k_equals_top_k_of_the_fact(spark, projects):
    from pyspark.sql import functions as F

    # Made-up ties: many rows share the largest amounts.
    tied = projects.withColumn(
        "project_amount", F.when(F.col("project_amount") > 50000, F.lit(77777.77).cast("decimal(18,2)"))
        .otherwise(F.col("project_amount")))
    for df in (projects, tied):
        for k in (1, 10, 25):
            direct = reports.top_projects_from_table(df, RUN_TS, k)
            via_fact = reports.top_projects(project_samples(df, RUN_TS), k)
            assert direct.columns == via_fact.columns
            assert sorted(direct.collect()) == sorted(via_fact.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_projected_final_funding(spark, data_root, scale):
    rows = spark.read.parquet(os.path.join(data_root, scale, "project_base.parquet")).collect()
    starts = {}
    for r in rows:
        if r.declaration_date:
            starts[r.disaster_number] = min(r.declaration_date.date(), starts.get(r.disaster_number, dt.date.max))
    ages = {d: (jobs.PROJECTED_AS_OF - s).days // 90 for d, s in starts.items()}

    def total(disaster, k):
        end = starts[disaster] + dt.timedelta(days=90 * k)
        return sum(r.total_obligated or 0 for r in rows if r.disaster_number == disaster and r.first_obligation_date and r.first_obligation_date.date() < end)

    ages = {d: a for d, a in ages.items() if a >= 1}
    curves = {d: [total(d, k) for k in range(a + 1)] for d, a in ages.items()}
    growth = {}
    for k in range(1, max(ages.values())):
        older = [c for d, c in curves.items() if ages[d] > k]
        before = sum(c[k] for c in older)
        growth[k] = float(sum(c[k + 1] for c in older)) / float(before) if before > 0 else 1.0
    got = {r.disaster_number: r for r in jobs.projected_final_funding(spark, os.path.join(data_root, scale)).collect()}
    assert got.keys() == ages.keys()
    for d, age in ages.items():
        assert (got[d].age_periods, got[d].obligated) == (age, curves[d][age])
        assert got[d].projected == pytest.approx(float(curves[d][age]) * math.prod(growth[k] for k in range(age, max(ages.values()))))
