"""Batches of a stream are measured in bytes, not in files, and read once."""

from __future__ import annotations

import datetime as dt

from spendscope.streaming import jobs
from spendscope.streaming.jobs import hourly_stream, run_until_caught_up

from .frames import hourly_rows


def test_a_load_of_many_small_files_is_one_batch(spark, tmp_path):
    hourly_rows(spark, {dt.date(2025, 1, d): d for d in range(1, 13)}).repartition(6).write.parquet(f"{tmp_path}/landing")
    batches = []
    writer = hourly_stream(spark, f"{tmp_path}/landing").writeStream.foreachBatch(lambda df, i: batches.append(df.count()))
    run_until_caught_up(writer, f"{tmp_path}/checkpoint", spark)
    assert batches == [12]


def test_validation_reads_a_batch_once(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    rows = hourly_rows(spark, {day: 2}).unionByName(hourly_rows(spark, {day: 3}))
    for column, value in (("report_hour_utc", None), ("partner_id", " "), ("report_hour_utc", dt.datetime(2025, 1, 1, 3, 30))):
        rows = rows.unionByName(hourly_rows(spark, {day: 5}, **{column: value}))
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    out = str(tmp_path)
    jobs.quarantine_batch(rows.mapInArrow(passed, rows.schema), 0, out)
    assert read.value == 5
    for _ in range(2):  # A batch that comes again still counts once.
        jobs.quarantine_batch(rows.where("partner_id = ' '"), 1, out)
    found = {r["outcome"]: (r["rows"], int(r["partner_cost_usd"])) for r in jobs.outcome_totals(spark, out).collect()}
    assert found == {"accepted": (2, 5), "missing_hour": (1, 5), "missing_partner": (2, 10), "not_whole_hour": (1, 5)}
    assert jobs.quarantined_rows(spark, out).groupBy("outcome").count().count() == 3
