"""Vector codes and exact top-k search, compared with plain versions. All vectors are invented."""

import math

import numpy as np
import pytest

from fundwise.llm.top_matches import top_matches
from fundwise.llm.vector_codes import compress_vectors, decode_vectors, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector string"


def invented(spark, n, width=8, seed=0):
    """Random vectors with equal ones, ties, a zero vector, and some that can't take part."""
    rng = np.random.default_rng(seed)
    vectors = np.round(rng.standard_normal((n, width)), 2)
    vectors[n // 2 :: 7] = vectors[1]
    vectors[3] = 0
    rows = [(k, v.tolist(), None if k % 5 == 0 else k % 3, "other", "other") for k, v in enumerate(vectors)]
    rows += [(n, None, 1, "x", "y"), (n + 1, [math.nan] * width, 1, "x", "y"), (n + 2, [None] + [1.0] * (width - 1), 1, "x", "y"), (n + 3, [], None, "", "")]
    rows += [(n + 4, [math.inf] + [0.0] * (width - 1), 1, "x", "y"), (1, vectors[1].tolist(), 2, "again", "")]
    return spark.createDataFrame(rows, SCHEMA)


def usable(frame, width=8):
    rows = [r for r in frame.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding) and len(r.embedding) == width]
    return rows, np.floor(256 * np.array([r.embedding for r in rows], float).reshape(len(rows), width)).astype(np.int64)


def plain_codes(vectors, first, parts, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[first].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if turn < rounds else ():
            mine = cut[codes[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return codes, distances.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n,entries", [(300, 16), (20, 64)])
def test_codes_equal_plain_k_means(spark, n, entries):
    frame = invented(spark, n)
    rows, vectors = usable(frame)
    first = sorted(range(len(rows)), key=lambda k: rows[k].vec_id)[:entries]
    codes, errors, books = plain_codes(vectors, first, parts=4, rounds=2)
    got, got_books = compress_vectors(frame, parts=4, entries=entries)
    assert (got_books == books).all()
    expected = sorted((r.vec_id, c.astype(np.uint8).tobytes(), int(e)) for r, c, e in zip(rows, codes, errors))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.collect()) == expected
    assert ((decode_vectors(codes, got_books) - vectors) ** 2).sum(axis=1).tolist() == errors.tolist()


def test_nearest_entry_from_any_earlier_one():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (40, 3))
    entries[7] = entries[30]  # ties go to the smaller index
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    for own in (np.zeros(500, int), rng.integers(0, 40, 500), distances.argmax(axis=1)):
        nearest, best = nearest_entries(points, entries, own)
        assert (nearest == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    codes, books = compress_vectors(empty)
    assert codes.count() == 0 and books.size == 0
    assert compress_vectors(invented(spark, 9).where("embedding is null"))[0].count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 2.0], None, "", ""), (2, [1.0, 2.0, 3.0], None, "", "")], SCHEMA)
    assert [r.vec_id for r in compress_vectors(mixed, parts=2)[0].collect()] == [1]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(mixed, parts=3)


def plain_matches(rows, vectors, asked, k):
    out = set()
    for j in asked:
        scores = vectors @ vectors[j]
        order = sorted((i for i in range(len(rows)) if rows[i].vec_id != rows[j].vec_id), key=lambda i: (-scores[i], rows[i].vec_id))
        out |= {(rows[j].vec_id, n + 1, rows[i].vec_id, int(scores[i])) for n, i in enumerate(order[:k])}
    return out


@pytest.mark.parametrize("scale", [256, 1 << 20])
def test_matches_equal_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr("fundwise.llm.top_matches.SHARD", 64)  # several shards and blocks
    frame = invented(spark, 400, seed=2)
    rows, _ = usable(frame)
    vectors = np.floor(scale * np.array([r.embedding for r in rows], float)).astype(np.int64)
    asked = [k for k, r in enumerate(rows) if r.vec_id % 4 == 1]
    got = top_matches(frame, frame.where("vec_id % 4 = 1"), k=5, scale=scale)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_matches(rows, vectors, asked, 5))


def test_later_slices_only_probe_what_can_still_win(spark):
    frame = invented(spark, 5000, width=16, seed=3)
    rows, vectors = usable(frame, 16)
    asked = [k for k, r in enumerate(rows) if r.vec_id % 500 == 7]
    got = top_matches(frame, frame.where("vec_id % 500 = 7"), k=3)
    assert sorted(map(tuple, got.collect())) == sorted(plain_matches(rows, vectors, asked, 3))


def test_matches_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = invented(spark, 9)
    assert top_matches(empty, empty).count() == 0
    assert top_matches(some, empty).count() == 0
    two = spark.createDataFrame([(1, [-1.0, 0.0], 1, "", ""), (2, [1.0, 0.0], 1, "", ""), (3, [1.0], 1, "", "")], SCHEMA)
    assert sorted(map(tuple, top_matches(two, two, scale=1).collect())) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    with pytest.raises(Exception, match="too large"):
        top_matches(spark.createDataFrame([(1, [1e30], 1, "", "")], SCHEMA), two).count()
