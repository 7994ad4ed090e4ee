"""Reports on landed pages, against Python statements over the same bodies."""

import collections
import json
import os

import pytest

from fundwise.operators.cleaning import clean_records
from fundwise.plans import landing
from fundwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, SOURCE_FIELDS, TEXT_WIDTHS
from fundwise.sources.pages import unnest_records
from tests import brute_force
from tests.compare import assert_same

SCALES = ["sf0.001", "odd"]


def load(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pages = spark.read.parquet(f"{d}/pa_pages.parquet")
    base = spark.read.parquet(f"{d}/project_base.parquet")
    return pages, base, [r.asDict() for r in pages.collect()], [r.asDict() for r in base.collect()]


def raw_records(page_rows):
    seen = {}
    for r in page_rows:
        seen.setdefault(r["page_id"], r["body"])
    for page_id in sorted(seen):
        recs = json.loads(seen[page_id]).get("PublicAssistanceFundedProjectsDetails") or []
        for pos, rec in enumerate(recs):
            yield page_id, pos, rec


def key_of(rec):
    return int(rec["disasterNumber"]), rec["pwNumber"][:50]


@pytest.mark.parametrize("scale", SCALES)
def test_unnest_records(spark, data_root, scale):
    pages, _, page_rows, _ = load(spark, data_root, scale)
    expected = []
    for page_id, pos, rec in raw_records(page_rows):
        row = {"page_id": page_id, "pos": pos}
        row.update({col: brute_force.as_text(rec.get(src)) for src, col in SOURCE_FIELDS.items()})
        row["extra_fields"] = sorted(k for k in rec if k not in SOURCE_FIELDS)
        expected.append(row)
    got = [r.asDict() for r in unnest_records(pages).collect()]
    assert_same(got, expected, ["page_id", "pos", *SOURCE_FIELDS.values(), "extra_fields"])


@pytest.mark.parametrize("scale", SCALES)
def test_clean_records(spark, data_root, scale):
    pages, _, page_rows, _ = load(spark, data_root, scale)
    expected = [dict(rec, page_id=p, pos=i) for p, i, rec, _ in brute_force.landed(page_rows)]
    got = [r.asDict() for r in clean_records(pages).collect()]
    assert_same(got, expected, ["page_id", "pos", *SOURCE_FIELDS.values()])


@pytest.mark.parametrize("scale", SCALES)
def test_latest_and_conflicts(spark, data_root, scale):
    pages, base, page_rows, base_rows = load(spark, data_root, scale)
    arrivals = collections.defaultdict(list)
    for (page_id, pos, rec, _), (_, _, raw) in zip(brute_force.landed(page_rows), raw_records(page_rows)):
        arrivals[key_of(raw)].append((page_id, pos, rec, raw))
    latest = [{"disaster_number": k[0], "pw_number": k[1], "page_id": v[-1][0], "pos": v[-1][1], "arrivals": len(v)}
              for k, v in arrivals.items()]
    got = [r.asDict() for r in landing.latest_per_key(pages).collect()]
    assert_same(got, latest, ["disaster_number", "pw_number", "page_id", "pos", "arrivals"])

    conflicts = []
    for k, v in arrivals.items():
        if len(v) < 2:
            continue
        amounts = {a[2]["project_amount"] for a in v}
        statuses = {a[2]["project_status"] for a in v}
        conflicts.append({"disaster_number": k[0], "pw_number": k[1], "arrivals": len(v),
                          "distinct_amounts": len(amounts), "distinct_statuses": len(statuses),
                          "conflicting": len(amounts) > 1 or len(statuses) > 1})
    got = [r.asDict() for r in landing.conflicting_duplicates(pages).collect()]
    assert_same(got, conflicts, list(conflicts[0]) if conflicts else ["disaster_number"])

    stored = {(r["disaster_number"], r["pw_number"]): r for r in base_rows}
    changes = []
    late = []
    for k, v in arrivals.items():
        if k in stored:
            inc = brute_force.as_text(v[-1][3].get("hash"))
            inc = None if inc in brute_force.SENTINELS else inc
            changes.append({"disaster_number": k[0], "pw_number": k[1], "stored_hash": stored[k]["hash_value"],
                            "incoming_hash": inc, "changed": stored[k]["hash_value"] != inc})
            for page_id, pos, rec, _ in v:
                s = stored[k]["last_refresh"]
                if rec["last_refresh"] is not None and s is not None and rec["last_refresh"] < s:
                    late.append({"page_id": page_id, "pos": pos, "disaster_number": k[0], "pw_number": k[1],
                                 "incoming_refresh": rec["last_refresh"], "stored_refresh": s})
    got = [r.asDict() for r in landing.hash_change_report(pages, base).collect()]
    assert_same(got, changes, ["disaster_number", "pw_number", "stored_hash", "incoming_hash", "changed"])
    got = [r.asDict() for r in landing.late_updates_report(pages, base).collect()]
    assert_same(got, late, ["page_id", "pos", "disaster_number", "pw_number", "incoming_refresh", "stored_refresh"])


@pytest.mark.parametrize("scale", SCALES)
def test_profiles(spark, data_root, scale):
    pages, _, page_rows, _ = load(spark, data_root, scale)
    prof = {c: dict(column_name=c, absent=0, json_null=0, sentinel=0, unparseable=0) for c in SOURCE_FIELDS.values()}
    cut = {}
    for _, _, rec in raw_records(page_rows):
        for src, col in SOURCE_FIELDS.items():
            p = prof[col]
            if src not in rec:
                p["absent"] += 1
                continue
            v = brute_force.as_text(rec[src])
            if v is None:
                p["json_null"] += 1
            elif v in brute_force.SENTINELS:
                p["sentinel"] += 1
            elif col in DATE_COLUMNS and brute_force.parse_date(v) is None:
                p["unparseable"] += 1
            elif col in AMOUNT_COLUMNS and brute_force.parse_amount(v) is None:
                p["unparseable"] += 1
            if col in TEXT_WIDTHS and v is not None and len(v) > TEXT_WIDTHS[col]:
                c = cut.setdefault(col, {"column_name": col, "values_cut": 0, "max_length": 0})
                c["values_cut"] += 1
                c["max_length"] = max(c["max_length"], len(v))
    got = [r.asDict() for r in landing.dirty_value_profile(pages).collect()]
    assert_same(got, list(prof.values()), ["column_name", "absent", "json_null", "sentinel", "unparseable"])
    got = [r.asDict() for r in landing.truncated_text_report(pages).collect()]
    assert_same(got, list(cut.values()), ["column_name", "values_cut", "max_length"])


def test_validate_records_lists_every_breach(spark):
    from tests.test_ingest import envelope, pages_df

    # Records made up for the test: each breaks one load rule.
    bad = [
        {"disasterNumber": 1, "pwNumber": "None"},
        {"disasterNumber": 1, "pwNumber": "2", "hash": "a" * 65},
        {"disasterNumber": 1, "pwNumber": "3", "projectAmount": "-1e17", "mitigationAmount": "Infinity"},
        {"disasterNumber": "x1", "pwNumber": "4"},
        {"disasterNumber": 1, "pwNumber": "5", "projectAmount": "9999999999999999.99"},
    ]
    got = {tuple(r) for r in landing.validate_records(pages_df(spark, [envelope(bad)])).collect()}
    assert got == {
        (1, 0, "null_key", "pw_number"),
        (1, 1, "too_long", "hash_value"),
        (1, 2, "out_of_range", "project_amount"),
        (1, 2, "out_of_range", "mitigation_amount"),
        (1, 3, "bad_integer", "disaster_number"),
    }


def test_row_fingerprints_follow_content(spark):
    from tests.test_ingest import envelope, pages_df

    a = {"disasterNumber": 1, "pwNumber": "1", "county": "A"}
    b = {"county": "A", "pwNumber": "1", "disasterNumber": 1}
    c = {"disasterNumber": 1, "pwNumber": "1", "county": "B"}
    rows = landing.row_fingerprints(pages_df(spark, [envelope([a, b, c])])).orderBy("pos").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_validate_records_agrees_with_its_sql_statement(spark):
    import duckdb

    from fundwise.plans import sql
    from tests.test_ingest import envelope, pages_df

    # Records made up for the test: each breaks one load rule, one breaks none.
    bad = [
        {"disasterNumber": 1, "pwNumber": ""},
        {"disasterNumber": 1, "pwNumber": "2", "hash": "b" * 70},
        {"disasterNumber": 1, "pwNumber": "3", "totalObligated": "1e16", "federalShareObligated": "-inf"},
        {"disasterNumber": "abc", "pwNumber": "4"},
        {"disasterNumber": 5, "pwNumber": "5", "projectAmount": "12.5"},
    ]
    pages = pages_df(spark, [envelope(bad), envelope(bad[:2])])
    con = duckdb.connect()
    con.register("pa_pages", pages.toPandas())
    expected = {tuple(r) for r in con.execute(sql.load("validate_records")).fetchall()}
    got = {tuple(r) for r in landing.validate_records(pages).collect()}
    assert got == expected and len(got) == 7


def test_numbers_that_no_column_can_hold_are_unparseable(spark):
    from tests.test_ingest import envelope, pages_df

    # Amounts made up for the test.
    pages = pages_df(spark, [envelope([{"projectAmount": v} for v in ("1e17", "Infinity", "0", "abc", "nan", None)])])
    profile = {r.column_name: r for r in landing.dirty_value_profile(pages.union(pages)).collect()}
    assert tuple(profile["project_amount"]) == ("project_amount", 0, 1, 1, 3)
    assert tuple(profile["county"]) == ("county", 6, 0, 0, 0) and len(profile) == 25
    empty = landing.dirty_value_profile(pages.limit(0)).collect()
    assert len(empty) == 25 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0)}


def record_page(record):
    return '{"PublicAssistanceFundedProjectsDetails": [%s]}' % record


def test_repeated_field_names_keep_the_last_value(spark):
    from tests.test_ingest import pages_df

    one, two = '{"disasterNumber": 1, "pwNumber": "1", "county": "B"}', '{"county": "A", "disasterNumber": 1, "pwNumber": "1", "county": "B"}'
    pages = pages_df(spark, [record_page(one), record_page(two)])
    assert len({r.fingerprint for r in landing.row_fingerprints(pages).collect()}) == 1
    assert {r.county for r in clean_records(pages).collect()} == {"B"}


@pytest.mark.parametrize("number,key", [("4001.0", 4001), ('"4001.0"', None), ("4.001e3", 4001), ("4001.5", None)])
def test_whole_numbers_are_disaster_numbers(spark, number, key):
    from tests.test_ingest import pages_df

    pages = pages_df(spark, [record_page('{"disasterNumber": %s, "pwNumber": 5.0}' % number)])
    row = clean_records(pages).first()
    assert (row.disaster_number, row.pw_number) == (key, "5")
    assert [r.rule for r in landing.validate_records(pages).collect()] == ["bad_integer"] * (key is None)
