"""Period totals and budgets on a small daily table built here (leap day,
repeated budget month, zero budget, empty period, a range across a year)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendscope.operators import periods as P

DAYS = [
    ("2023-01-10", 100, 13000),
    ("2023-02-28", 100, 14000),
    ("2023-03-01", 999, 99900),
    ("2024-01-31", 50, 7500),
    ("2024-02-01", 60, 9000),
    ("2024-02-29", 40, 6400),
    ("2024-03-01", 500, 75000),
]
BUDGET = [(2024, 1, 25, 10000), (2024, 2, 100, 10000), (2024, 2, 25, 4000), (2024, 3, 0, 0), (2024, 4, 10, 1500)]


def frames(spark):
    days = spark.createDataFrame(
        [(dt.date.fromisoformat(d), Decimal(u), Decimal(lc)) for d, u, lc in DAYS],
        "local_date date, partner_cost_usd decimal(24,6), partner_cost_local decimal(24,6)",
    )
    budget = spark.createDataFrame(
        [(y, m, Decimal(u), Decimal(lc)) for y, m, u, lc in BUDGET],
        "year int, month int, partner_cost_usd decimal(24,6), partner_cost_local decimal(24,6)",
    )
    return days, budget


def kpis(spark, as_of):
    days, budget = frames(spark)
    periods = P.reporting_periods(as_of)
    spend = P.period_spend(days, periods, {"local": "partner_cost_local", "usd": "partner_cost_usd"})
    return {r.period: r for r in P.kpi_rows(spend, P.budget_in_range(budget, periods)).collect()}


def test_leap_day_and_repeated_budget(spark):
    k = kpis(spark, dt.date(2024, 2, 29))
    assert (k["MTD"].current_usd, k["MTD"].previous_usd, k["MTD"].budget_usd) == (100, 100, 125)
    assert k["MTD"].yoy_usd == 0.0 and abs(k["MTD"].yoy_local - (15400 / 14000 - 1)) < 1e-12
    assert k["MTD"].achievement == 0.8
    assert (k["QTD"].current_usd, k["QTD"].previous_usd, k["QTD"].achievement) == (150, 200, 1.0)


def test_empty_period_still_has_a_row(spark):
    k = kpis(spark, dt.date(2024, 5, 15))
    assert k["MTD"].current_usd == 0 and k["MTD"].yoy_usd is None and k["MTD"].achievement is None
    assert k["QTD"].budget_usd == 10 and k["QTD"].achievement == 0.0
    assert k["YTD"].current_usd == 650 and k["YTD"].previous_usd == 1199
    assert abs(k["YTD"].achievement - 4.0625) < 1e-12


def test_budget_across_year_boundary(spark):
    _, budget = frames(spark)
    rng = [P.Period("range", dt.date(2023, 12, 15), dt.date(2024, 2, 10))]
    row = P.budget_in_range(budget, rng).collect()[0]
    assert row.budget_usd == 150
