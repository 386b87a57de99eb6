"""The dashboard's figures from the stored daily fact instead of hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import dates, labels
from spendscope.operators import periods as P
from spendscope.plans.kpis import BOTH_CURRENCIES, kpi_scorecard_frame
from spendscope.plans.reports import money_sum, monthly_trend_frame
from spendscope.sources.store import FactStore, Snapshot
from spendscope.sources.tables import read_budget_csv

FIGURES = ("actual", "previous", "yoy", "budget", "achievement")


def _period_kpis(fact: DataFrame, budget: DataFrame, cfg: ReportConfig) -> DataFrame:
    periods = P.reporting_periods(cfg.as_of)
    lo, hi = P.covering_range(periods)
    in_range = fact.where(F.col("local_date").between(dates.date_lit(lo), dates.date_lit(hi)))
    return P.kpi_rows(P.period_spend(in_range, periods, BOTH_CURRENCIES), P.budget_in_range(budget, periods))


def _with_freshness(panel: DataFrame, fact: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Adds the store's latest day and refresh time to every row."""
    latest = fact.agg(F.date_format(F.max("local_date"), "yyyy-MM-dd").alias("latest")).scalar()
    updated_at = (snapshot.state.stamp or {}).get("last_updated") or labels.EM_DASH
    return panel.select("*", latest.alias("latest_data_date"), F.lit(updated_at).alias("updated_at"))


def scorecard_from_store(store: FactStore, budget: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The display-ready scorecard per period from the stored fact, with the store's
    latest day and refresh time. Fails on an empty store. Budget lines without an
    amount count as 0."""
    snapshot = store.snapshot()
    fact = snapshot.reporting_table()
    budget = budget.na.fill(0, ["partner_cost_usd", "partner_cost_local"])
    return _with_freshness(kpi_scorecard_frame(_period_kpis(fact, budget, cfg)), fact, snapshot)


def dashboard_from_store(
    store: FactStore, budget_csv: str, cfg: ReportConfig = DEFAULT_CONFIG, months: int = 13
) -> DataFrame:
    """Period KPIs and the monthly trend per currency, each row with the store's
    latest day and refresh time. Reads both tiers, the budget file and the stamp;
    fails on an empty store and on a budget file without its columns. Budget
    lines without an amount count as 0."""
    snapshot = store.snapshot()
    fact = snapshot.reporting_table()
    budget = read_budget_csv(store.spark, budget_csv).na.fill(0, ["partner_cost_usd", "partner_cost_local"])
    kpis = _period_kpis(fact, budget, cfg)
    no_money, no_ratio = F.lit(None).cast(schemas.MONEY), F.lit(None).cast("double")

    def cell(currency: str, *values: Column) -> Column:
        return F.struct(F.lit(currency).alias("currency"), *[v.alias(n) for n, v in zip(FIGURES, values, strict=True)])

    usd = cell("USD", *[F.col(c) for c in ("current_usd", "previous_usd", "yoy_usd", "budget_usd", "achievement")])
    yen = cell("JPY", *[F.col(c) for c in ("current_local", "previous_local", "yoy_local")], no_money, no_ratio)
    period_panel = kpis.select(
        F.lit("period").alias("panel"), F.col("period").alias("label"), F.inline(F.array(usd, yen))
    )
    monthly = fact.groupBy("year", "month").agg(*[money_sum(c).alias(c) for c in BOTH_CURRENCIES.values()])
    month_panel = monthly_trend_frame(monthly, budget, months).select(
        F.lit("month").alias("panel"),
        F.date_format("ym", "yyyy-MM").alias("label"),
        "currency",
        "actual",
        no_money.alias("previous"),
        no_ratio.alias("yoy"),
        "budget",
        "achievement",
    )
    return _with_freshness(period_panel.unionByName(month_panel), fact, snapshot)
