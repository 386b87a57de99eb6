"""Period KPI reports: month-, quarter- and year-to-date spend against last
year and against budget, plus the scorecard and comparison tables built on
them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import dates, labels
from spendscope.operators import periods as P
from spendscope.operators.dimensions import prepare_lookups, with_media
from spendscope.plans.common import scoped_rows
from spendscope.sources.tables import SourceTables

PERIOD_KPI_COLUMNS = (
    "period",
    "start_date",
    "end_date",
    "current_local",
    "current_usd",
    "previous_local",
    "previous_usd",
    "budget_usd",
    "yoy_local",
    "yoy_usd",
    "achievement",
)
BOTH_CURRENCIES = {"local": "partner_cost_local", "usd": "partner_cost_usd"}


def period_kpis_frame(
    hourly: DataFrame, budget: DataFrame, cfg: ReportConfig, periods: list[P.Period]
) -> DataFrame:
    """KPI row per period from the reported partners' hourly rows."""
    lo, hi = P.covering_range(periods)
    rows = scoped_rows(hourly, cfg, lo, hi)
    spend = P.period_spend(rows, periods, BOTH_CURRENCIES)
    return P.kpi_rows(spend, P.budget_in_range(budget, periods)).select(*PERIOD_KPI_COLUMNS)


def period_kpis(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-, quarter- and year-to-date partner spend in both currencies,
    against the same days a year earlier and against budget."""
    t = SourceTables(spark, data_dir)
    return period_kpis_frame(t.hourly, t.budget, cfg, P.reporting_periods(cfg.as_of))


def custom_range_kpis(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    start: dt.date = dt.date(2024, 10, 1),
    end: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Spend, YoY and whole-month budget achievement for any local-day range,
    including ranges that cross a year."""
    t = SourceTables(spark, data_dir)
    kpis = period_kpis_frame(t.hourly, t.budget, cfg, [P.Period("range", start, end)])
    return kpis.select(*PERIOD_KPI_COLUMNS[1:])


def period_kpis_by_partner(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Period KPIs per reported partner; every partner gets a row for every
    period even without delivery. There is no budget per partner."""
    t = SourceTables(spark, data_dir)
    periods = P.reporting_periods(cfg.as_of)
    lo, hi = P.covering_range(periods)
    rows = scoped_rows(t.hourly, cfg, lo, hi)
    spend = P.period_spend(rows, periods, BOTH_CURRENCIES, group_cols=("partner_id",))
    # One row per configured partner and period, so partners without delivery still appear.
    grid = F.broadcast(
        t.spark.createDataFrame(
            [(partner, p.name) for partner in cfg.partners for p in periods], "partner_id string, period string"
        )
    )
    zero = F.lit(0).cast(schemas.MONEY)
    full = grid.join(spend, ["partner_id", "period"], "left").join(
        t.partners.select("partner_id", "partner_name"), "partner_id", "left"
    )
    out = full.select(
        "period",
        "partner_id",
        "partner_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("current_local", "current_usd", "previous_local", "previous_usd")],
    )
    return out.select(
        "*",
        labels.growth(F.col("current_local"), F.col("previous_local")).alias("yoy_local"),
        labels.growth(F.col("current_usd"), F.col("previous_usd")).alias("yoy_usd"),
    )


def period_kpis_by_media(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Period USD spend and YoY per media label, for every media with a row in
    the period or its prior-year range."""
    t = SourceTables(spark, data_dir)
    periods = P.reporting_periods(cfg.as_of)
    lo, hi = P.covering_range(periods)
    rows = scoped_rows(t.hourly, cfg, lo, hi)
    # Pre-aggregate to (day, ad group, campaign) before classifying, so name
    # lookups touch far fewer rows than the hourly source holds.
    daily = rows.groupBy("local_date", "ad_group_id", "campaign_id").agg(
        F.sum("partner_cost_usd").alias("partner_cost_usd")
    )
    lookups = prepare_lookups(t, cfg)
    media_days = with_media(daily, lookups, cfg)
    spend = P.period_spend(media_days, periods, {"usd": "partner_cost_usd"}, group_cols=("media",))
    # Keep only (period, media) pairs with at least one row in either range.
    present = []
    for p in periods:
        rng = F.col("local_date").between(dates.date_lit(p.start), dates.date_lit(p.end)) | F.col(
            "local_date"
        ).between(dates.date_lit(p.prev_start), dates.date_lit(p.prev_end))
        present.append(F.max(rng.cast("int")).alias(p.name))
    seen = media_days.groupBy("media").agg(*present)
    seen = seen.select(
        "media",
        F.inline(F.array(*[F.struct(F.lit(p.name).alias("period"), F.col(p.name).alias("seen")) for p in periods])),
    ).where(F.col("seen") == 1)
    out = spend.join(seen.select("media", "period"), ["media", "period"], "inner")
    return out.select(
        "period",
        "media",
        "current_usd",
        "previous_usd",
        labels.growth(F.col("current_usd"), F.col("previous_usd")).alias("yoy_usd"),
    )


def kpi_scorecard_frame(kpis: DataFrame) -> DataFrame:
    a = F.col("achievement")
    r = F.coalesce(a, F.lit(0.0))
    spend_usd = labels.money_label(F.col("current_usd"), "USD")
    return kpis.select(
        "period",
        labels.percent_label(a).alias("achievement_label"),
        spend_usd.alias("spend_usd_label"),
        labels.money_label(F.col("current_local"), "JPY").alias("spend_local_label"),
        labels.percent_label(F.col("yoy_usd"), "% YoY").alias("yoy_usd_label"),
        labels.percent_label(F.col("yoy_local"), "% YoY").alias("yoy_local_label"),
        F.concat(
            F.lit("Actual "), spend_usd, F.lit(" / Budget "), labels.money_label(F.col("budget_usd"), "USD")
        ).alias("budget_label"),
        labels.capped_progress(a).alias("progress_pct"),
        F.concat(labels.percent_text(r), F.lit("%")).alias("progress_label"),
        labels.period_band(a).alias("band"),
    )


def kpi_scorecard(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display-ready scorecard per period: spend, growth and achievement
    labels, capped progress and a status band."""
    return kpi_scorecard_frame(period_kpis(spark, data_dir, cfg))


def yoy_comparison(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-year and this-year spend per period and currency as a long table."""
    kpis = period_kpis(spark, data_dir, cfg)
    rows = []
    for currency, suffix in (("JPY", "local"), ("USD", "usd")):
        for label, prefix in (("Last Year", "previous"), ("This Year", "current")):
            rows.append(
                F.struct(
                    F.lit(currency).alias("currency"),
                    F.lit(label).alias("year_label"),
                    F.col(f"{prefix}_{suffix}").alias("amount"),
                    labels.money_label(F.col(f"{prefix}_{suffix}"), currency).alias("amount_label"),
                )
            )
    return kpis.select("period", F.inline(F.array(*rows)))


def month_end_projection(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-end spend projected from the month-to-date run rate, against the
    month's budget, in USD and yen."""
    t = SourceTables(spark, data_dir)
    start = cfg.as_of.replace(day=1)
    days_elapsed = (cfg.as_of - start).days + 1
    days_in_month = dates.month_end(cfg.as_of).day
    rows = scoped_rows(t.hourly, cfg, start, cfg.as_of)
    mtd = rows.agg(
        F.coalesce(F.sum("partner_cost_usd"), F.lit(0)).cast(schemas.MONEY).alias("USD"),
        F.coalesce(F.sum("partner_cost_local"), F.lit(0)).cast(schemas.MONEY).alias("JPY"),
    )
    budget = t.budget.where((F.col("year") == cfg.as_of.year) & (F.col("month") == cfg.as_of.month)).agg(
        F.sum("partner_cost_usd").cast(schemas.MONEY).alias("USD"),
        F.sum("partner_cost_local").cast(schemas.MONEY).alias("JPY"),
    )
    m = mtd.select(F.inline(F.array(*[F.struct(F.lit(c).alias("currency"), F.col(c).alias("mtd")) for c in ("USD", "JPY")])))
    b = budget.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("currency"), F.col(c).alias("budget")) for c in ("USD", "JPY")]))
    )
    projected = F.col("mtd").cast("double") / F.lit(float(days_elapsed)) * F.lit(float(days_in_month))
    return m.join(b, "currency", "left").select(
        "currency",
        "mtd",
        F.lit(days_elapsed).alias("days_elapsed"),
        F.lit(days_in_month).alias("days_in_month"),
        projected.alias("projected"),
        "budget",
        F.when(F.col("budget") != 0, projected / F.col("budget").cast("double")).alias("projected_achievement"),
    )
