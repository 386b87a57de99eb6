"""Periodic runs against a scan of every lag over every text."""

from __future__ import annotations

import hashlib
import random

import pytest

from spendscope.llm import periodic_runs

DOCS = "doc_id long, text string, runs string, start int"


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(2)
    made = []
    for _ in range(600):
        words = []
        for _ in range(pick.randint(0, 8)):
            pattern = [pick.choice("abcde") for _ in range(pick.randint(1, 7))]
            loose = [pick.choice("abcdefghijklmnop") for _ in range(pick.randint(1, 20))]
            words += pick.choice([loose, (pattern * 40)[: pick.randint(1, 40)]])
        made.append(pick.choice(["", "\n"]) + pick.choice([" ", "  ", "\t"]).join(words) + pick.choice(["", " "]))
    nested = " ".join((["a"] * 7 + ["b"] + ["c", "d"] * 5) * 5)
    odd = [None, "", " \n", "one", nested, "ünï " * 5_000, " ".join(f"w{i % 900}" for i in range(20_000)), "x" * 100_000]
    return [*enumerate(odd), *((100 + i, t) for i, t in enumerate(made)), (None, nested), (4, nested)]


def test_runs_match_a_scan_of_every_lag(spark, texts):
    # Columns beyond the text clash with names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS).repartition(3)
    expected = []
    for i, text in texts:
        words = (text or "").split()
        runs = runs_by_hand(words)
        dropped = {w for start, n, period in runs for w in range(start + period, start + n)}
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        expected.append(
            (i, len(runs), start, length, period, 1000 * length // period if runs else None)
            + (sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha256(" ".join(w for k, w in enumerate(words) if k not in dropped)))
        )
    assert sum(row[1] for row in expected) > 500
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str) == sorted(expected, key=str)


def test_a_long_repetition_is_one_run_and_collapses(spark):
    text = "start " + "again and " * 60_000 + "end"
    row = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 120_000, 2)]
    assert row["collapsed"] == "start again and end"


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0
