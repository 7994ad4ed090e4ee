"""Stored API answers: what is loaded, set aside or no longer listed, answer by answer."""

import json
import os

import pytest

from fundwise import jobs
from fundwise.plans.api_answers import load_usable, unlisted_projects
from fundwise.schemas import KEY, PROJECT_COLUMNS
from tests import brute_force
from tests.compare import assert_same

ARRAY = "PublicAssistanceFundedProjectsDetails"
SCHEMA = "run_id bigint, top int, skip bigint, status int, body string"


def load(spark, data_root, scale):
    tables = [spark.read.parquet(os.path.join(data_root, scale, f"{t}.parquet")) for t in ("project_base", "api_responses")]
    return [[r.asDict() for r in t.collect()] for t in tables]


def envelope(answer):
    """The parsed body of a good answer, else None."""
    try:
        body = json.loads(answer["body"] or "") if answer["status"] < 400 else None
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def usable(record):
    """Whether a record of the given tables can be loaded; only keys break rules there."""
    number, key = (brute_force.as_text(record.get(c)) for c in ("pwNumber", "disasterNumber"))
    return number not in (None, *brute_force.SENTINELS) and key is not None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_everything_usable_is_loaded(spark, data_root, scale):
    base, answers = load(spark, data_root, scale)
    pages = []
    for n, answer in enumerate(sorted((a for a in answers if a["top"] == 100), key=lambda a: (a["run_id"], a["skip"]))):
        if (body := envelope(answer)) is not None:
            pages.append({"page_id": n, "body": json.dumps({ARRAY: [r for r in body.get(ARRAY) or [] if usable(r)]})})
    got = jobs.load_with_quarantine(spark, os.path.join(data_root, scale))
    assert_same([r.asDict() for r in got.collect()], brute_force.fold(base, pages), PROJECT_COLUMNS)


def test_what_is_set_aside(spark, data_root, tmp_path):
    good = {"disasterNumber": 1, "pwNumber": "1"}
    bad = {"disasterNumber": 1, "pwNumber": "", "projectAmount": 5}  # made up: no number, and the only amount
    answers = [
        (1, 100, 0, 200, json.dumps({ARRAY: [good, bad]})), (1, 100, 100, 503, None), (1, 100, 200, 200, "[1]"), (1, 100, 300, 200, '{"cut'),
        (1, 1, 0, 200, json.dumps({ARRAY: [bad]})), (2, 100, 0, 200, "{}"),
    ]
    base = spark.read.parquet(os.path.join(data_root, "sf0.001", "project_base.parquet")).limit(0)
    load_usable(spark.createDataFrame(answers, SCHEMA), base, f"{tmp_path}/table", f"{tmp_path}/aside")
    (row,) = spark.read.parquet(f"{tmp_path}/table").collect()
    assert (row.disaster_number, row.pw_number, row.project_amount) == (1, "1", None)
    aside = {(r.run_id, r.skip, r.pos): (r.reason, r.text) for r in spark.read.parquet(f"{tmp_path}/aside").collect()}
    assert json.loads(aside.pop((1, 0, 1))[1]) == bad
    assert aside == {(1, 100, None): ("HTTP 503", None), (1, 200, None): ("no JSON object", "[1]"), (1, 300, None): ("no JSON object", '{"cut')}


def plain_unlisted(base, answers):
    runs = {}
    for answer in answers:
        if answer["top"] == 100:
            runs.setdefault(answer["run_id"], {})[answer["skip"]] = envelope(answer)
    listed = {}
    for run, pages in runs.items():
        keys, skip = set(), 0
        while pages.get(skip) is not None and pages[skip].get(ARRAY):
            keys |= {(int(r["disasterNumber"]), brute_force.as_text(r["pwNumber"])[:50]) for r in pages[skip][ARRAY] if usable(r)}
            skip += 100
        if pages.get(skip) is not None:
            listed[run] = keys
    if not listed:
        return set()
    latest = max(listed)
    return {
        (*key, max((run for run, keys in listed.items() if key in keys), default=None), row["project_amount"])
        for row in base if (key := tuple(row[k] for k in KEY)) not in listed[latest]
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unlisted_projects(spark, data_root, scale):
    base, answers = load(spark, data_root, scale)
    assert {tuple(r) for r in jobs.unlisted_projects(spark, os.path.join(data_root, scale)).collect()} == plain_unlisted(base, answers)


def test_only_complete_runs_list(spark):
    page = lambda *numbers: json.dumps({ARRAY: [{"disasterNumber": 1, "pwNumber": n} for n in numbers]})
    answers = [
        (1, 100, 0, 200, page("a", "b")), (1, 100, 100, 200, page("c")), (1, 100, 200, 200, "{}"), (1, 100, 300, 500, None),
        (2, 100, 0, 200, page("a")), (2, 100, 100, 200, page()), (2, 100, 200, 200, page("b")),
        (3, 100, 0, 200, page("d")), (3, 100, 100, 404, None), (3, 100, 200, 200, page()), (4, 100, 100, 200, page()),
    ]
    base = spark.createDataFrame([(1, n, None) for n in "abcd"], "disaster_number int, pw_number string, project_amount decimal(18,2)")
    found = lambda rows: {(r.pw_number, r.last_listed_run) for r in unlisted_projects(spark.createDataFrame(rows, SCHEMA), base).collect()}
    assert found(answers) == {("b", 1), ("c", 1), ("d", None)}
    assert found(answers[7:]) == set()
