"""Corpus operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import exact_dedup, jaccard_join, secrets, substring_dedup, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, version int"
SPACES = r"[\x20\x09-\x0D]"
WORDS = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 60)
    base = prose(2, 300)
    near = base.copy()
    near[150] = "changed"
    rows = [
        (1, " ".join(prose(3, 80) + shared + prose(4, 20))),
        (2, "\n".join(shared + prose(5, 100))),
        (3, " ".join(base)),
        (4, " ".join(near)),
        (5, "  ".join(base)),
        (6, None),
        (7, ""),
        (8, " \t\n"),
        (9, "only three words"),
        (10, "Only  THREE words"),
        (11, " ".join(["again"] * 90)),
        (12, "ünïcödé " * 30),
        (13, " ".join(prose(6, 30_000, 50_000))),
        (14, "x" * 200_000),
    ]
    rows += [(100 + i, " ".join(base[:200])) for i in range(40)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns beyond the text clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in texts], DOCS).repartition(5)


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        words = re.findall(WORDS, text or "")
        covered = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                covered[a : a + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c))
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeated_passages(docs).collect()} == expected


def test_repeated_passages_of_repeated_rows_and_null_ids(spark):
    text = " ".join(prose(1, 50))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    found = sorted(substring_dedup.remove_repeated_passages(rows).select("doc_id", "n_removed").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 0), (1, 0), (2, 0), (None, 50)]


def test_exact_duplicates_match_brute_force(docs, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(SPACES, "", text or "")].append((-len(text or ""), i))
    expected = {}
    for bare, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            expected[i] = (keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest())
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs).select(columns).collect()} == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {i for i, e in expected.items() if e[2]}


def test_one_of_fully_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")], "doc_id long, text string")
    assert sorted(r[0] for r in exact_dedup.drop_duplicates(rows).collect()) == [1, 2]


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(0)
    for n, width in ((1, 1), (1, 40), (500, 12), (5000, 45), (3, 63)):
        values = np.unique(rng.integers(0, 1 << width, n, dtype=np.uint64))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, width)) == values).all()


def shingles(text: str | None) -> set:
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[a : a + 5]) for a in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(sets: dict) -> dict:
    found = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            union = len(sets[i] | sets[j])
            if j < i and union and 100 * len(sets[i] & sets[j]) >= 80 * union and found[i] != found[j]:
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = {k: new if v == old else v for k, v in found.items()}
    return found


@pytest.mark.parametrize("block_rows", [2048, 4])
def test_similar_documents_match_brute_force(spark, docs, texts, block_rows):
    """Also with blocks so small that families and keys are cut."""
    chain = prose(9, 200)
    rows = [(200 + i, " ".join(chain[2 * i : 2 * i + 100])) for i in range(12)]
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: shingles(t) for i, t in texts + rows}
    expected = {i: (len(sets[i]), c) for i, c in components(sets).items()}
    table = docs.select("doc_id", "text").unionByName(extra)
    found = jaccard_join.similar_documents(table, block_rows=block_rows).select("doc_id", "n_shingles", "component_id")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_set_search_skips_no_link():
    rng = np.random.default_rng(3)
    common = rng.choice(10**6, 120, replace=False)
    sets = []
    for _ in range(150):
        own = np.where(rng.random(120) < rng.choice([0.02, 0.1, 0.3]), rng.integers(0, 10**6, 120), common)
        sets.append(np.unique(own).astype(np.uint64))
    expected = components({i: set(s.tolist()) for i, s in enumerate(sets)})
    found = {i: i for i in range(len(sets))}
    for a, b in jaccard_join.similar_sets(sets, 80):
        old, new = max(found[a], found[b]), min(found[a], found[b])
        found = {k: new if v == old else v for k, v in found.items()}
    assert found == expected


# The credentials below are made up for these tests.
KEY, SECRET = "AKIA" + "Z7Q2" * 4, "aB3" * 13


def test_credentials_are_linked_only_near_each_other(spark):
    rows = [
        (1, f"aws_key = {KEY}\nvalue {SECRET} at https://api.example.org/v1"),
        (2, f"a long token {SECRET} alone, and https://api.example.org/v1"),
        (3, f"key {KEY}\n\nother block {SECRET}"),
        (4, f'é "password": "hunter2hunter2" password=short'),
        (5, None),
        (6, f"{KEY} " + "far away " * 200 + SECRET),
        (6, f"{KEY} " + "far away " * 200 + SECRET),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = defaultdict(list)
    for r in found:
        kinds[r["doc_id"]].append([rows[r["doc_id"] - 1][1][s["start"] : s["end"]] for s in r["spans"]])
    assert kinds == {
        1: [[KEY, SECRET, "https://api.example.org/v1"]],
        2: [[]],
        3: [[KEY]],
        4: [['password": "hunter2hunter2']],
        5: [[]],
        6: [[KEY], [KEY]],
    }


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 4000 + "</p>"
    rows = [(5, "http://a.example/", long), (2, "http://b.example/\r\nx", long), (3, None, None), (4, "u", ""), (9, "u", "tiny")]
    rows += [(10, "u", "tiny"), (11, "u", "ends with\r\n"), (12, "u", "\r\n\r\n"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_archives(warc.with_revisits(pages), path, "2025-01-01T00:00:00Z", segment_bytes=1000)
    chunks = warc.read_archives(spark, path).cache()
    assert chunks.agg(F.max(F.length("data"))).first()[0] <= 1000
    data = defaultdict(dict)
    for r in chunks.where("record_type = 'response'").collect():
        data[r["page_id"]][r["chunk"]] = bytes(r["data"])
    texts = {i: b"".join(c[k] for k in sorted(c)).decode() for i, c in data.items()}
    assert texts == {i: t or "" for i, _, t in rows if i not in (5, None)}
    found = {r["page_id"]: r for r in warc.archived_payloads(chunks).collect()}
    size, digest = len(long.encode()), hashlib.sha256(long.encode()).hexdigest()
    revisit = found[5]
    assert (revisit["record_type"], revisit["refers_to"], revisit["payload_bytes"], revisit["payload_digest"]) == (
        "revisit",
        2,
        size,
        digest,
    )
    assert len(found) == len(rows)


@pytest.mark.parametrize("operator", [substring_dedup.remove_repeated_passages, exact_dedup.duplicate_groups])
def test_empty_tables_give_no_rows(spark, docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_empty_tables_have_no_links_or_secrets(docs):
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_short_passwords_count_near_their_login_or_address(spark):
    # The credentials are made up for this test.
    plain = "k3v9x1m7q2" * 2
    rows = [
        (1, "user: admin\npassword: hunter2\ndb://host/x"),
        (2, "password: hunter2 and nothing else"),
        (3, "user: admin\n\npassword: hunter2"),
        (4, f"login = robot\nvalue {plain}"),
        (5, f"value {plain} alone"),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["name"], rows[r["doc_id"] - 1][1][s["start"] : s["end"]]) for s in r["spans"]] for r in found} == {
        1: [("identifier", "user: admin"), ("short", "password: hunter2"), ("endpoint", "db://host/x")],
        2: [],
        3: [],
        4: [("identifier", "login = robot"), ("random", plain)],
        5: [],
    }
