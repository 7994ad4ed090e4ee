"""The corpus operators against plain versions, on small rows made up here."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from fundwise.llm.bpe import bpe_encode
from fundwise.llm.decontamination import common_length, find_benchmark_items, plain_words
from fundwise.llm.embedding_dedup import near_duplicate_vectors
from fundwise.operators.graph import connected_components
from fundwise.llm.licenses import RULES, scan_licenses
from fundwise.llm.pii import find_personal_data, find_spans, redact
from fundwise.llm.simhash import fingerprint, simhash_groups
from fundwise.llm.substring_dedup import remove_repeated_passages
from fundwise.llm.token_store import read_token_store, write_token_store
from fundwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fundwise.llm.url_filter import filter_urls, page_links

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
rnd = random.Random(4)
PASSAGE = " ".join(f"w{k}" for k in range(40))
LONG = " ".join(rnd.choice(["alpha", "beta", "gamma", "delta", "tau"]) for _ in range(50_000))
# Null, empty and blank texts, a null id, a repeated row, a repeated id, one very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, PASSAGE), (4, PASSAGE), (4, PASSAGE), (5, "x " + PASSAGE), (5, "other"), (6, LONG)]


def frame(spark, rows, schema="doc_id long, text string"):
    """Rows as documents, with more columns whose names operators use inside."""
    extra = {c: "mine" for c in ("id", "node", "key", "component_id", "fingerprint", "score", "spans", "sentence", "address", "window")}
    df = spark.createDataFrame(rows, schema)
    for name, value in extra.items():
        df = df.selectExpr("*", f"'{value}' as {name}")
    return df


def test_components_match_a_plain_search(spark):
    links = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(100, 100), (None, 3)]
    root = {n: n for pair in links if None not in pair for n in pair}
    for _ in root:
        for a, b in links:
            if a is not None and b is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == root
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    base = [[rnd.choice("abcdefgh") for _ in range(300)] for _ in range(8)]
    rows = []
    for n in range(120):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(300)] = rnd.choice("xyz")
        rows.append((n, " ".join(words)))
    rows += [(200, None), (201, "")]
    prints = {i: fingerprint((t or "").encode()) for i, t in rows}
    root = dict.fromkeys(prints)
    for i in root:
        root[i] = i
    for _ in range(len(root)):
        before = dict(root)
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    found = simhash_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], root[i]) for i in prints}


@pytest.mark.parametrize("sampled", [0.02, 1.0])  # with a whole sample, passages of a few texts count as frequent
def test_repeated_passages_match_a_plain_removal(spark, monkeypatch, sampled):
    monkeypatch.setattr("fundwise.llm.substring_dedup.SAMPLED", sampled)
    words = [rnd.choice(["a", "b", "ab", "ba"]) for _ in range(300)]
    rows = []
    for n in range(80):
        text = []
        while len(text) < rnd.randrange(80):
            start = rnd.randrange(300)
            text += words[start : start + rnd.randrange(30)] + ["same"] * rnd.randrange(18)
        rows.append((n, " ".join(text)))
    rows += [(80 + n, text) for n, (_, text) in enumerate(rows[::4])]  # whole copies
    first = {}
    for n, text in rows:
        split = text.split()
        for k in range(len(split) - 12):
            first.setdefault(tuple(split[k : k + 13]), n)
    for row in remove_repeated_passages(frame(spark, rows)).collect():
        split = rows[row.doc_id][1].split()
        gone = {k + j for k in range(len(split) - 12) if first[tuple(split[k : k + 13])] < row.doc_id for j in range(13)}
        assert row.text == " ".join(w for k, w in enumerate(split) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(split), len(gone))
        assert row.kept_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_bpe_and_token_store_match_the_tokenizers_library(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    letters = "abehinort'sdl ΣéǺ!9ß \x1c"
    rows = [(n, "".join(rnd.choice(letters) for _ in range(rnd.randrange(80)))) for n in range(300)]
    rows += [(300, None), (301, "<|endoftext|>It's <|x"), (302, LONG)]
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    for row in bpe_encode(frame(spark, rows), VOCABULARY, with_digests=True).collect():
        assert row.token_ids == expected[row.doc_id]
        text = library.decode(row.token_ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    folder = f"{tmp_path}/store"
    write_token_store(frame(spark, rows).repartition(3), folder, VOCABULARY)
    start = 0
    for row in read_token_store(spark, folder).orderBy("doc_id").collect():
        assert (row.start, row.token_ids) == (start, [*expected[row.doc_id], 1])
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        start += row.n_tokens
    wanted = spark.createDataFrame([(301,), (7,)], "doc_id long")
    assert {r.doc_id: r.token_ids[:-1] for r in read_token_store(spark, folder, wanted).collect()} == {i: expected[i] for i in (7, 301)}


def test_personal_data_matches_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}
    for _ in range(20_000):
        text = "".join(rnd.choice("0123..@@+- a") for _ in range(rnd.randrange(30)))
        found = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text)
                 if k == "email" or all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in find_spans(text) if s[0] in plain] == found
    # Invented values.
    text = "pay 4111 1111-1111 1111 or call +1 (017) 555-7713; http://me:pw@host.org token = 'ab12cd34'"
    assert [s[0] for s in find_spans(text)] == ["email", "card", "phone", "login", "account"]
    assert redact("mail a@b.org now", find_spans("mail a@b.org now")) == "mail <email> now"


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_base_kinds_match_plain_patterns_in_any_text():
    digits = lambda text: re.sub("[^0-9]", "", text)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p.lstrip("0") or 0) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    # Invented texts: pieces of such values, other letters and digits, a very long number.
    pieces = ["4111 1111", "-1111", "1111", "+1 (0", "17) 5", "55-77", "13", "me", "@", "host", ".org", ".", "255", "256", " ", "ſ", "K", "ı", "٣", "\U0001f600",
              "IBAN ", "GB82WEST1234569876543ſ", "GB82 WEST 1234 5698 7654 32", "account: ", "0" * 5000]
    for _ in range(20_000):
        text = "".join(rnd.choices(pieces, weights=[9] * 20 + [3] * 4 + [1] if rnd.random() < 0.1 else [9] * 20 + [3] * 4 + [0], k=rnd.randrange(14)))
        found = [(kind, m.start(), m.end()) for kind, (pattern, sound) in plain.items() for m in re.finditer(pattern, text) if sound(m[0])]
        assert [s for s in find_spans(text) if s[0] in plain] == found, text


def test_account_values_are_found_as_people_write_them():
    # Invented or published example values.
    iban = "DE89 3704 0044 0532 0130 00"
    cases = {f"IBAN: {iban} and more": iban, "my IBAN DE89370400440532013000.": "DE89370400440532013000", "account number: 12345678": "12345678",
             "Account no. 1234 5678, please": "1234 5678", f"account {iban}": iban, "SSN 123-45-6789": "123-45-6789", "passport: X1234567": "X1234567"}
    for text, value in cases.items():
        assert [text[a:b] for kind, a, b in find_spans(text) if kind == "account"] == [value]
    for text in ("IBAN: DE88 3704 0044 0532 0130 00", "an account of 12 years", "account number unknown"):
        assert not [s for s in find_spans(text) if s[0] == "account"]


def test_toxicity_learns_insults_and_scores_held_out_texts(spark):
    # "zorgle" and its forms are the made-up insult of this test.
    calm = [" ".join(rnd.choice(LONG.split()[:50]) for _ in range(12)) + f" word{n}long" for n in range(400)]
    rows = [(n, t if n % 4 else t + f" you zorgle{rnd.choice('xyz')}.") for n, t in enumerate(calm)]
    docs, labels = frame(spark, rows), spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int")
    scores = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scores)
    assert fit_toxicity(docs, labels.limit(0)).score("anything") < 0.5


def test_near_duplicate_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 16))
    vectors = [(n, (centres[n % 6] + 0.09 * draw.standard_normal(16) * (n % 3)).tolist(), n % 2) for n in range(150)]
    vectors += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, vectors[0][1], None)]
    units = np.array([v[1] for v in vectors[:150]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([v[2] for v in vectors[:150]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    found = near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == {n: int(near[n].sum()) - 1 for n in range(150)} | dict.fromkeys(range(200, 204), 0)
    component = {r.vec_id: r.component_id for r in found}
    assert all(component[i] == component[j] for i, j in zip(*np.nonzero(near)))


def test_a_single_link_between_dense_groups_is_found(spark):
    # Two clouds of linked vectors, so far apart that only their closest members link.
    draw = np.random.default_rng(2)
    cloud = draw.standard_normal((4000, 6))
    cloud *= 0.09 * draw.random((4000, 1)) ** (1 / 6) / np.linalg.norm(cloud, axis=1, keepdims=True)
    one, two = cloud[:2000], cloud[2000:]
    apart = lambda gap: np.linalg.norm(one[:, None] - two - [gap, 0, 0, 0, 0, 0], axis=2).min()
    gap = next(g for g in np.arange(0.2, 0.5, 0.001) if apart(g) > 0.1985)
    two[:, 0] += gap
    vectors = np.c_[np.ones(4000), cloud - [gap / 2, 0, 0, 0, 0, 0]]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    assert 0 < near[:2000, 2000:].sum() < 10
    rows = [(n, v.tolist(), 1) for n, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert {r.component_id for r in found} == {0}


def test_licences_need_their_sentences_in_order(spark):
    rules = [("ONE", ["First part. Second part."]), ("TWO", ["Just this line"])]
    rows = [(1, "Intro.\nFirst part. More. SECOND   part!"), (2, "Second part. First part."), (3, "just*** this line\nFirst part."), (4, None)]
    found = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, rows), rules).collect()}
    assert found == {1: ["ONE"], 2: [], 3: ["TWO"], 4: []}


def test_licences_are_found_in_wrapped_and_commented_texts(spark):
    names = {name for name, _ in RULES}
    rows, expected = [], []
    for name, statement in RULES:
        for mark in ("", " * ", "# ", "// "):
            rows.append((len(rows), "\n".join(mark + line for line in textwrap.wrap("Some words. " + " ".join(statement), 70))))
            expected.append([name])
    rows += [(len(rows), "This project is licensed under the MIT License, see LICENSE."), (len(rows) + 1, "It is not licensed under the MIT License.")]
    found = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, rows)).collect()}
    assert found == dict(enumerate([*expected, ["MIT"], []]))
    assert {"BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "AGPL-3.0", "ISC"} <= names


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/x", '<link rel="canonical" href="http://bad.net/1">'), (2, "https://a.org/x#t", None), (3, "http://c.org/", "<p>"),
         (4, "http://ok.com/z", "<link href='http://bad.net/1' rel=canonical>"), (5, None, None)],
        "page_id long, url string, html string",
    )
    found = filter_urls(pages, [("block", "bad.net/"), ("allow", "com/")], page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_blocks_come_from_home_pages_and_relative_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/x", '<link rel="canonical" href="http://bad.org/">'), (2, "http://c.org/en/x?q=1", '<link rel="canonical" href="../no/y">'),
         (3, "http://c.org/en/z", '<link rel="canonical" href="z2">'), (4, "http://d.org/", '<link rel="canonical" href="http://[half">')],
        "page_id long, url string, html string",
    )
    found = filter_urls(pages, [("block", "bad.org/"), ("block", "c.org/no/")], page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_licences_by_identifier_version_and_denial(spark):
    notice = next(lines for name, lines in RULES if name == "GPL-3.0-or-later")
    full = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n How to Apply These Terms to Your New Programs\n" + "\n".join(notice)
    cases = {
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"], "It isn't licensed under the MIT License.": [],
        "Licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"], "CC0 1.0 Universal": ["CC0-1.0"],
        full: ["GPL-3.0"], "\n".join(notice): ["GPL-3.0-or-later"], "\n".join(notice) + full: ["GPL-3.0", "GPL-3.0-or-later"],
        "Mozilla Public License Version 2.0": ["MPL-2.0"],
    }
    found = scan_licenses(frame(spark, list(enumerate(cases)))).collect()
    assert {r.doc_id: r.licenses for r in found} == dict(enumerate(cases.values()))


def test_benchmark_items_are_found_in_long_and_reworded_texts(spark):
    items = [(n, " ".join(f"q{n}x{k % 23}" for k in range(20 + n)) + f". The answer is r{n}") for n in range(12)]
    reworded = items[3][1].split()
    reworded[2:12:3] = ["changed"] * 4
    rows = [*ODD, (10, LONG + " " + items[5][1] + " " + LONG), (11, " ".join(reworded)), (12, " ".join(items[4][1].split()[:6]))]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    found = find_benchmark_items(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 5), (11, 3)}
    assert common_length([b"a", b"b", b"c"], [b"c", b"a", b"x", b"c"]) == 2


def test_benchmark_items_are_found_at_any_place_and_beside_repeated_words(spark):
    common, rare = [f"c{k}" for k in range(30)], [f"r{k}" for k in range(29)]
    mixed = [w for pair in zip(common, [*rare, "end"]) for w in pair][:59]
    reworded = [w if w[0] == "c" or k > 50 else "changed" for k, w in enumerate(mixed)]
    short = [f"s{k}" for k in range(15)]
    items = [(1, " ".join(mixed), "r28"), (2, " ".join(short), None), (3, "loud", None)]
    rows = [(n, " ".join(["x"] * n + reworded + ["x"] * 70)) for n in range(0, 64, 3)]
    rows += [(100 + n, " ".join(["loud"] * (40 + n) + short + ["loud"] * 60)) for n in range(0, 32, 5)]
    rows += [(1000 + n, " ".join(common)) for n in range(200)]  # makes these words common
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame(spark, rows), benchmark, answer_col="answer").collect()}
    assert {(n, 1) for n in range(0, 64, 3)} | {(100 + n, 2) for n in range(0, 32, 5)} <= found
    assert not {pair for pair in found if pair[0] >= 1000}


def test_benchmark_items_equal_a_search_of_all_pairs(spark, monkeypatch):
    """Everyday words alone are no leak, however many of them a text shares with an item."""
    monkeypatch.setattr("fundwise.llm.decontamination.BLOCK", 7)
    random.seed(6)
    everyday = ["the", "of", "is", "was", "that", "and", "to", "in"] * 4 + [f"w{k}" for k in range(60)]
    items = [(n, " ".join(random.choices(everyday, k=random.choice([12, 20, 45, 150])))) for n in range(20)] + [(90, "The"), (91, "Is the was that of.")]
    rows = []
    for n in range(150):
        words = random.choices(everyday, k=random.randrange(400))
        if n % 3 == 0:
            copied = [w if random.random() > 0.1 else "other" for w in items[n % 20][1].split()]
            words[len(words) // 2 : len(words) // 2] = copied
        rows.append((n, " ".join(words)))
    surely, at_most = set(), set()
    for item, text in items:
        words = plain_words(text)
        size = -(-len(words) // -(-len(words) // 60))
        for part in (words[k : k + size] for k in range(0, len(words), size)):
            exact = len(part) < 12
            for pairs, stretch in ((surely, len(part) * 5 // 4), (at_most, len(part) * 3 // 2 + 4)):
                for n, doc in rows if len(set(part)) >= 4 else ():
                    doc = plain_words(doc)
                    runs = (doc[k : k + (len(part) if exact else stretch)] for k in range(len(doc)))
                    if any(run == part if exact else common_length(part, run) >= 0.8 * len(part) for run in runs):
                        pairs.add((n, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame(spark, rows), benchmark).collect()}
    assert surely <= found <= at_most and 40 < len(found) < 80


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_every_operator_returns_a_row_for_each_row(spark, tmp_path, rows):
    docs = frame(spark, rows)
    write_token_store(docs, f"{tmp_path}/store", VOCABULARY)
    results = [simhash_groups(docs), remove_repeated_passages(docs), bpe_encode(docs, VOCABULARY), read_token_store(spark, f"{tmp_path}/store"),
               find_personal_data(docs), scan_licenses(docs), score_toxicity(docs, ToxicityModel({}))]
    for result in results:
        assert sorted(str(r[0]) for r in result.collect()) == sorted(str(i) for i, _ in rows)
    assert find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
