"""Properties of the keyed upsert on generated batches (Hypothesis)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundwise import config
from fundwise.operators.constraints import ConstraintError, check, violations
from fundwise.plans.ingest import empty_projects, ingest
from fundwise.schemas import PROJECT_COLUMNS, PROJECT_SCHEMA
from tests import brute_force
from tests.compare import assert_same
from tests.test_ingest import pages_df

# Small made-up records: few keys so they repeat, optional fields so pages differ in
# what they carry, dirty values among the clean ones.
record = st.fixed_dictionaries(
    {"disasterNumber": st.integers(1, 3), "pwNumber": st.sampled_from(["1", "2", "01", "x"])},
    optional={
        "county": st.one_of(st.none(), st.sampled_from(["A", "B", "nan", "", " C "])),
        "projectAmount": st.one_of(st.none(), st.sampled_from([1.5, "2.005", "junk", "1e3", -4])),
        "declarationDate": st.sampled_from(["2020-01-02", "2020-01-02T03:04:05+02:00", "bad", None]),
        "projectSize": st.sampled_from(["Small", "Large", "NaT"]),
        "extra": st.just(1),
    },
)
batches = st.lists(st.lists(record, min_size=0, max_size=5), min_size=1, max_size=4)


def bodies(pages):
    return [json.dumps({"PublicAssistanceFundedProjectsDetails": recs}) for recs in pages]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_upsert_equals_in_order_fold(spark, pages):
    df = pages_df(spark, bodies(pages))
    out = config.scratch_path(spark, "prop")
    ingest(spark, df, empty_projects(spark), out)
    got = [r.asDict() for r in spark.read.parquet(out).collect()]
    expected = brute_force.fold([], [r.asDict() for r in df.collect()])
    assert_same(got, expected, list(PROJECT_COLUMNS))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches, batches)
def test_two_batches_equal_one(spark, first, second):
    both = pages_df(spark, bodies(first + second))
    a = config.scratch_path(spark, "prop-a")
    ingest(spark, pages_df(spark, bodies(first)), empty_projects(spark), a)
    b = config.scratch_path(spark, "prop-b")
    ingest(spark, pages_df(spark, bodies(second), start_id=len(first) + 1), spark.read.parquet(a), b)
    c = config.scratch_path(spark, "prop-c")
    ingest(spark, both, empty_projects(spark), c)
    x, y = spark.read.parquet(b), spark.read.parquet(c)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_run_ts_stamps_audit_columns(spark):
    ts = dt.datetime(2027, 1, 1)
    old = {c: None for c in PROJECT_COLUMNS}
    old.update(disaster_number=1, pw_number="1", created_at=dt.datetime(2020, 1, 1))
    keep = dict(old, pw_number="9")
    base = spark.createDataFrame([old, keep], PROJECT_SCHEMA)
    page = json.dumps({"PublicAssistanceFundedProjectsDetails": [
        {"disasterNumber": 1, "pwNumber": "1"}, {"disasterNumber": 1, "pwNumber": "2"}]})
    out = config.scratch_path(spark, "stamp")
    ingest(spark, pages_df(spark, [page]), base, out, run_ts=ts)
    rows = {r.pw_number: r for r in spark.read.parquet(out).collect()}
    assert (rows["1"].created_at, rows["1"].updated_at) == (dt.datetime(2020, 1, 1), ts)
    assert (rows["2"].created_at, rows["2"].updated_at) == (ts, ts)
    assert (rows["9"].created_at, rows["9"].updated_at) == (dt.datetime(2020, 1, 1), None)


def test_constraints(spark):
    df = spark.createDataFrame(
        [(1, "a", "xx"), (1, "a", None), (None, "b", "yyyy")], "k int, p string, t string")
    found = violations(df, not_null=["k"], widths={"t": 3}, keys=["k", "p"])
    assert found == {("not_null", "k"): 1, ("too_long", "t"): 1, ("duplicate_key", "k,p"): 2}
    try:
        check(df, not_null=["k"])
        raise AssertionError("expected a breach")
    except ConstraintError as err:
        assert "not_null on k: 1" in str(err)
