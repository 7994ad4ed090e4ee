"""Merkle manifests compared with a tree built row by row. All texts are invented."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundwise.llm import merkle
from fundwise.llm.merkle import Parent, merkle_manifest

SCHEMA = "doc_id bigint, source string, text string, tree string, digest int"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, text)))


def plain_tree(nodes):
    """Top digest and, per node, its runs of siblings as (slot, run)."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for k, under in enumerate(members):
            for node in under:
                paths[node].append((k % 3, runs[k // 3]))
        nodes, members = [digest(*r) for r in runs], [sum(members[k : k + 3], []) for k in range(0, len(members), 3)]
    return nodes[0], paths


def plain_manifest(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append(plain_tree([leaf(r, r.text) for r in groups[name]]))
    root, upper = plain_tree([t[0] for t in trees])
    out = []
    for name, (subroot, paths), above in zip(names, trees, upper):
        for row, path in zip(groups[name], paths):
            proof = ["".join(run[:slot] + run[slot + 1 :]) for slot, run in path + above]
            folded = leaf(row, changed(row.text))
            for slot, run in path + above:
                folded = digest(*run[:slot], folded, *run[slot + 1 :])
            out.append((row.doc_id, leaf(row, row.text), subroot, root, digest(*proof), folded, folded == root, proof))
    return sorted(out, key=repr)


ODD = [(None, None, "no id", "", 1), (None, None, None, "", 2), (5, "", "", "", 3), (5, "", "", "", 3), (6, "é", "ü\n\U0001f600", "", 4), (7, "z", "long " * 50_000, "", 5)]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_tree_built_row_by_row(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    rows = [(k, "large", f"text {k}\nend" if k % 2 else f"text {k}", "x", k) for k in range(100)]
    rows += [(k, f"s{k % 11}", f"text {k}\n", "x", k) for k in range(100, 140)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle_manifest(docs, COLUMNS, now={"text": F.replace("text", F.lit("\n"), F.lit(""))}, with_proof=True)
    expected = plain_manifest(docs.collect(), lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_unchanged_rows_are_verified_and_small_tables_work(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for part in (docs, docs.limit(0), docs.where("doc_id = 7")):
        got = merkle_manifest(part, COLUMNS)
        assert got.count() == part.count() == got.where("verified").count()
    alone = got.first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == digest()


def test_a_parent_resumes_its_state_before_each_child():
    children = [digest(c) for c in "abc"]
    parent = Parent(children)
    for slot in range(3):
        changed = [*children[:slot], digest("new"), *children[slot + 1 :]]
        assert parent.fold(slot, digest("new")) == digest(*changed)
