"""Groups of near-equal titles, against a comparison of all pairs. All titles are invented."""

import collections
import os
import random
import unicodedata
from decimal import Decimal

import pytest

from fundwise.operators.similar_sets import similar_sets
from fundwise.plans.double_funding import double_funding_groups

SCHEMA = "disaster_number int, pw_number string, state_abbreviation string, county string, application_title string, project_amount decimal(18,2)"


def words(title):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (title or "").upper())
    return frozenset(kept.split())


def plain_groups(rows):
    places = collections.defaultdict(list)
    for row in rows:
        if row.state_abbreviation is not None and row.county is not None and words(row.application_title):
            places[row.disaster_number, row.state_abbreviation, row.county].append((row.pw_number, words(row.application_title), row.project_amount))
    out = set()
    for (disaster, _, _), members in places.items():
        members.sort(key=lambda m: m[0])
        group = list(range(len(members)))
        for i, (_, a, _) in enumerate(members):
            for j in range(i):
                b = members[j][1]
                if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        for g, n in collections.Counter(group).items():
            if n > 1:
                mine = [m for k, m in enumerate(members) if group[k] == g]
                amounts = [m[2] for m in mine if m[2] is not None]
                total = sum(amounts) if amounts else None
                out |= {(disaster, m[0], mine[0][0], n, total) for m in mine}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_projects(spark, data_root, scale):
    projects = spark.read.parquet(os.path.join(data_root, scale, "project_base.parquet"))
    assert {tuple(r) for r in double_funding_groups(projects).collect()} == plain_groups(projects.collect())


def test_one_very_large_county(spark):
    random.seed(4)
    vocabulary = [f"word{n}" for n in range(30)] + ["of", "the", "ROAD", "Straße", "é"]
    rows = []
    for n in range(900):
        title = random.choices(vocabulary, k=random.choice([1, 2, 5, 9, 10, 12, 30]))
        rows.append((1, f"{n:04d}", "TX", "Large", " ".join(title), Decimal(n)))
        if n % 3 == 0:  # a reworded copy: another order, case and punctuation, a word more or less
            random.shuffle(title)
            changed = title[1:] if n % 2 else [*title, "more"]
            rows.append((1, f"x{n}", "TX", "Large", ", ".join(changed).upper(), None))
    rows += [(1, "a", "TX", None, "same title", None), (1, "b", "TX", None, "same title", None), (1, "c", None, "Large", "same title", None)]
    rows += [(1, "d", "TX", "Small", None, None), (1, "e", "TX", "Small", " -- ", None), (2, "f", "TX", "Small", "same title", None), (2, "g", "TX", "Small", "title: SAME", None)]
    projects = spark.createDataFrame(rows, SCHEMA)
    got = double_funding_groups(projects).collect()
    assert {tuple(r) for r in got} == plain_groups(projects.collect()) and len(got) > 300
    assert double_funding_groups(projects.limit(0)).count() == 0


def test_sets_that_meet_often_are_linked_once(spark):
    words = [f"w{n}" for n in range(20)]
    sets = spark.createDataFrame([("g", 1, words), ("g", 2, words[1:]), ("h", 3, words)], "place string, id int, words array<string>")
    assert [tuple(r) for r in similar_sets(sets, ["place"], "id", "words").collect()] == [(1, 2)]
