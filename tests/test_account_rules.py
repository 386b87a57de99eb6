"""Budget moves worked out by hand, and market-type rules given by name."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG
from spendscope.plans.accounts import campaign_budget_reallocation
from spendscope.plans.fact import build_daily_fact
from spendscope.plans.reports import monthly_trend

from .frames import duckdb_over, hourly_rows, rows_of_spark

CFG = DEFAULT_CONFIG


def save(spark, folder, **tables):
    for name, rows in tables.items():
        df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name])
        df.write.parquet(f"{folder}/{name}.parquet")


def test_budget_moves_to_the_fastest_campaigns_that_lack_it(spark, tmp_path):
    # Ten days are left: a campaign that spent 14 in two weeks can spend 10 more.
    cfg = CFG.with_(as_of=dt.date(2025, 6, 20))
    spent = {"idle": 0, "fast": 140, "slow": 28, "other": 14}
    hourly = None
    for campaign, usd in spent.items():
        rows = hourly_rows(spark, {dt.date(2025, 6, 15): usd, dt.date(2025, 3, 31): 1000}, campaign_id=campaign)
        hourly = rows if hourly is None else hourly.unionByName(rows)
    lines = [("idle", 50), ("idle", None), ("fast", 150), ("slow", 40), ("other", 10), (None, 5), ("unknown", 9)]
    save(
        spark,
        tmp_path,
        delivery_hourly=hourly,
        campaigns=[("idle", None, "a"), ("fast", "F", "a"), ("slow", "S", "a"), ("other", "O", "b"), ("unplanned", "U", "a")],
        campaign_budgets=[(i, 2025, 5, c, None if n is None else Decimal(n), None) for i, (c, n) in enumerate(lines)],
    )
    found = {r["campaign_id"]: r for r in campaign_budget_reallocation(spark, str(tmp_path), cfg, stretch=1.0).collect()}
    # "fast" has 10 left and can spend 100; "slow" has 12 left and can spend 20.
    assert {c: (r["can_spend_usd"], r["change_usd"]) for c, r in found.items()} == {
        "idle": (0, -50),
        "fast": (100, 50),
        "slow": (20, 0),
        "other": (10, 0),
    }
    assert found["fast"]["new_budget_usd"] == 200


def test_moves_balance_on_the_given_tables(spark, data_root):
    # The smallest tables hold too few campaigns for any move.
    moves = campaign_budget_reallocation(spark, f"{data_root}/sf0.01")
    rows = moves.collect()
    assert any(r["change_usd"] for r in rows)
    totals = moves.groupBy("advertiser_id").agg(F.sum("change_usd").alias("n")).where("n <> 0")
    assert totals.isEmpty()
    for r in rows:
        left = max(r["budget_usd"] - r["spent_usd"], 0)
        assert r["change_usd"] <= max(r["can_spend_usd"] - left, 0) and -r["change_usd"] <= max(left - r["can_spend_usd"], 0)


def test_market_type_by_a_named_sql_function(spark, data_dir):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION deal_kind(marketplace STRING, deal STRING) RETURNS STRING "
        "RETURN CASE WHEN deal IS NOT NULL THEN 'Private' WHEN marketplace IS NOT NULL THEN 'Open' END"
    )
    typed = build_daily_fact(spark, data_dir, CFG.with_(market_type="deal_kind"))
    in_python = lambda marketplace, deal: F.when(deal.isNotNull(), "Private").when(marketplace.isNotNull(), "Open")
    assert rows_of_spark(typed) == rows_of_spark(build_daily_fact(spark, data_dir, CFG.with_(market_type=in_python)))
    totals = typed.groupBy("market_type").agg(F.sum("partner_cost_usd"), F.sum("click_count")).collect()
    partners = ", ".join(f"'{p}'" for p in CFG.partners)
    expected = duckdb_over(data_dir).execute(
        f"""SELECT CASE WHEN deal_id IS NOT NULL THEN 'Private' WHEN marketplace_name IS NOT NULL THEN 'Open' END,
            SUM(partner_cost_usd), SUM(click_count)
        FROM delivery_hourly LEFT JOIN marketplaces USING (marketplace_id)
        WHERE partner_id IN ({partners})
            AND CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) BETWEEN '{CFG.history_start}' AND '{CFG.history_end}'
        GROUP BY 1"""
    )
    assert {tuple(r) for r in totals} == set(expected.fetchall())


def test_an_unknown_market_type_function_fails(spark, data_dir):
    with pytest.raises(AnalysisException, match="no_such_rule"):
        build_daily_fact(spark, data_dir, CFG.with_(market_type="no_such_rule")).collect()


def test_budget_lines_without_an_amount_count_as_zero(spark, tmp_path):
    june, may = dt.date(2025, 6, 5), dt.date(2025, 5, 5)
    save(spark, tmp_path, delivery_hourly=hourly_rows(spark, {june: 3, may: 2}), budget_lines=[(2025, 6, None, None)])
    found = {(r["month"], r["currency"]): (r["budget"], r["band"]) for r in monthly_trend(spark, str(tmp_path)).collect()}
    assert found[6, "USD"] == (0, "met") and found[6, "JPY"][0] == 0
    assert found[5, "USD"] == (None, "no_budget")
