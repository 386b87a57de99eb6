"""Reports over a few made-up hourly rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG
from spendscope.plans.models import spend_anomaly_detection
from spendscope.plans.quality import hourly_duplicate_rows, validate_hourly_source
from spendscope.plans.reports import market_type_rollup

from .frames import hourly_rows

FIRST = dt.date(2025, 1, 1)


def test_a_spike_after_constant_spend_is_flagged(spark, tmp_path):
    days = {FIRST + dt.timedelta(d): 100 for d in range(39)} | {FIRST + dt.timedelta(39): 100_000}
    hourly_rows(spark, days).write.parquet(f"{tmp_path}/delivery_hourly.parquet")
    found = spend_anomaly_detection(spark, str(tmp_path)).collect()
    assert {(r["entity_type"], r["local_date"], r["direction"]) for r in found} == {
        (kind, FIRST + dt.timedelta(39), "spike") for kind in ("partner", "campaign")
    }


def test_a_market_type_rule_reads_the_deal_id(spark, tmp_path):
    rows = hourly_rows(spark, {FIRST: 1}, deal_id="d1").unionByName(hourly_rows(spark, {FIRST: 3}, deal_id="d2"))
    rows.write.parquet(f"{tmp_path}/delivery_hourly.parquet")
    spark.createDataFrame([], schemas.SOURCE_SCHEMAS["marketplaces"]).write.parquet(f"{tmp_path}/marketplaces.parquet")
    rule = DEFAULT_CONFIG.with_(market_type=lambda marketplace, deal: F.concat(F.lit("market "), deal))
    found = market_type_rollup(spark, str(tmp_path), rule).collect()
    assert {r["market_type"]: int(r["partner_cost_usd"]) for r in found} == {"market d1": 1, "market d2": 3}


def test_rows_that_cannot_be_placed_are_quarantined(spark, tmp_path):
    good = hourly_rows(spark, {FIRST: 1})
    rows = good.unionByName(good)
    for column, value in (("report_hour_utc", None), ("partner_id", " "), ("report_hour_utc", dt.datetime(2025, 1, 1, 3, 30))):
        rows = rows.unionByName(hourly_rows(spark, {FIRST: 5}, **{column: value}))
    rows.write.parquet(f"{tmp_path}/delivery_hourly.parquet")
    found = validate_hourly_source(spark, str(tmp_path), quarantine_dir=f"{tmp_path}/quarantine").collect()
    expected = {"accepted": 2, "missing_hour": 1, "missing_partner": 1, "not_whole_hour": 1}
    assert {r["outcome"]: r["rows"] for r in found} == expected
    assert spark.read.parquet(f"{tmp_path}/quarantine").groupBy("outcome").count().count() == 3
    assert [r["copies"] for r in hourly_duplicate_rows(spark, str(tmp_path)).collect()] == [2]
