"""Running sums fed batch by batch, with repeats of a batch as after a restart."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import types as T

from spendscope.streaming.partials import PartialSums

SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("name", T.StringType()), T.StructField("n", T.LongType())]
)
DAYS = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def test_batches_add_up_once_and_fold_into_months(spark, tmp_path):
    sums = PartialSums(spark, str(tmp_path), ("day", "name"), "day", SCHEMA, fold_every=3)
    assert sums.read().isEmpty()
    expected: dict[tuple, int | None] = {}
    files = []
    for batch in range(14):
        rows = [(DAYS[batch % 2], "a", batch), (DAYS[2], None, 1), (DAYS[0], "all null", None), (DAYS[0], "a", 100)]
        for _ in range(2 if batch in (2, 4, 11) else 1):
            added = sums.add(spark.createDataFrame(rows, SCHEMA), batch)
        assert added.count() == 4
        for day, name, n in rows:
            before = expected.get((day, name))
            expected[day, name] = before if n is None else (before or 0) + n
        if batch in (0, 2, 5, 10, 13):
            assert {(r["day"], r["name"]): r["n"] for r in sums.read().collect()} == expected
        files.append(len(list(Path(tmp_path).rglob("place=*"))))
    assert files[-1] <= 2 * 3 + 8
    of_day = {(r["day"], r["name"]): r["n"] for r in sums.read({DAYS[0]}).collect()}
    assert of_day == {key: n for key, n in expected.items() if key[0] == DAYS[0]}


def test_sums_in_the_base_are_not_added_up_again(spark, tmp_path, capsys):
    sums = PartialSums(spark, str(tmp_path), ("day", "name"), "day", SCHEMA, fold_every=2)
    for batch in range(3):
        sums.add(spark.createDataFrame([(DAYS[0], "a", 1)], SCHEMA), batch)
        sums.read().explain()
        assert ("Aggregate" in capsys.readouterr().out) == (batch != 1)
        assert sums.read().collect() == sums.read({DAYS[0]}).collect() == [(DAYS[0], "a", batch + 1)]
