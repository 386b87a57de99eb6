"""Spend and delivery reports over the hourly source and the daily fact.

Every report aggregates before it joins names, so lookups meet grouped rows
rather than hourly ones, and shares or ranks are computed with windows over
already-grouped rows (a month's advertisers, a quarter's campaigns), never
over raw delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import dates, labels
from spendscope.operators.dimensions import prepare_lookups
from spendscope.operators.fact import market_type_column
from spendscope.plans.common import scoped_rows, with_local_date
from spendscope.plans.fact import build_daily_fact, classify_media, daily_fact_for_range
from spendscope.sources.tables import SourceTables


def money_sum(col: str, zero: bool = True) -> Column:
    """Sum skipping NULLs; 0 instead of NULL when ``zero``."""
    s = F.sum(col)
    return (F.coalesce(s, F.lit(0)) if zero else s).cast(schemas.MONEY)


def count_sum(col: str, zero: bool = True) -> Column:
    s = F.sum(col)
    return (F.coalesce(s, F.lit(0)) if zero else s).cast("bigint")


def share_of(value: str, *partition: str) -> Column:
    """value / sum(value) over the partition, as a double; NULL when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return labels.ratio(F.col(value), total)


def weekday_monday_first(day: Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)


def partner_daily_spend(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily cost and delivery per partner over all partners."""
    t = SourceTables(spark, data_dir)
    daily = (
        with_local_date(t.hourly, cfg)
        .groupBy("partner_id", "local_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum("advertiser_cost_usd", zero=False).alias("advertiser_cost_usd"),
            money_sum("partner_cost_usd", zero=False).alias("partner_cost_usd"),
            money_sum("partner_cost_local", zero=False).alias("partner_cost_local"),
            money_sum("media_cost_usd", zero=False).alias("media_cost_usd"),
            money_sum("data_cost_usd", zero=False).alias("data_cost_usd"),
            count_sum("impression_count", zero=False).alias("impression_count"),
            count_sum("click_count", zero=False).alias("click_count"),
        )
    )
    names = prepare_lookups(t, cfg).partner_names
    return daily.join(names, "partner_id", "left").select(
        "partner_id",
        "local_date",
        "partner_name",
        "rows",
        "advertiser_cost_usd",
        "partner_cost_usd",
        "partner_cost_local",
        "media_cost_usd",
        "data_cost_usd",
        "impression_count",
        "click_count",
    )


def monthly_actuals_frame(hourly: DataFrame, cfg: ReportConfig) -> DataFrame:
    rows = scoped_rows(hourly, cfg)
    return rows.groupBy(F.year("local_date").alias("year"), F.month("local_date").alias("month")).agg(
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
        money_sum("partner_cost_local").alias("partner_cost_local"),
    )


def monthly_actuals(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner spend per local month in USD and yen for the reported partners."""
    return monthly_actuals_frame(SourceTables(spark, data_dir).hourly, cfg)


def monthly_budget_frame(budget: DataFrame) -> DataFrame:
    return budget.groupBy("year", "month").agg(
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
        money_sum("partner_cost_local").alias("partner_cost_local"),
    )


def monthly_budget_totals(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget per month in both currencies; repeated lines of a month add up."""
    return monthly_budget_frame(SourceTables(spark, data_dir).budget)


def monthly_trend_frame(actual: DataFrame, budget_lines: DataFrame, months: int) -> DataFrame:
    """The latest ``months`` of the monthly totals ``actual`` against budget."""
    # Top-k by month: only ``months`` rows survive the sort.
    latest = actual.orderBy(F.col("year").desc(), F.col("month").desc()).limit(months)
    budget = budget_lines.groupBy("year", "month").agg(
        money_sum("partner_cost_usd").alias("budget_usd"),
        money_sum("partner_cost_local").alias("budget_local"),
    )
    joined = latest.join(budget, ["year", "month"], "left")
    cells = []
    for currency, actual_col, budget_col in (
        ("USD", "partner_cost_usd", "budget_usd"),
        ("JPY", "partner_cost_local", "budget_local"),
    ):
        # Lines without an amount count as 0; only a month without any line has no budget.
        b = F.col(budget_col)
        cells.append(
            F.struct(
                F.lit(currency).alias("currency"),
                F.col(actual_col).alias("actual"),
                b.alias("budget"),
            )
        )
    long = joined.select("year", "month", F.inline(F.array(*cells)))
    return long.select(
        "year",
        "month",
        dates.month_key("year", "month").alias("ym"),
        "currency",
        "actual",
        "budget",
        labels.ratio(F.col("actual"), F.col("budget")).alias("achievement"),
        labels.monthly_band(F.col("actual"), F.col("budget")).alias("band"),
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, months: int = 13
) -> DataFrame:
    """The latest ``months`` months with delivery, actual against budget with
    achievement and a status band, in USD and in yen."""
    t = SourceTables(spark, data_dir)
    return monthly_trend_frame(monthly_actuals_frame(t.hourly, cfg), t.budget, months)


def weekly_spend_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly spend and delivery of the reported partners, weeks starting on
    Monday in local time."""
    rows = scoped_rows(SourceTables(spark, data_dir).hourly, cfg)
    week = F.date_sub(F.col("local_date"), weekday_monday_first(F.col("local_date")) - F.lit(1))
    return rows.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
        money_sum("partner_cost_local").alias("partner_cost_local"),
        count_sum("impression_count").alias("impression_count"),
        count_sum("click_count").alias("click_count"),
    )


def daypart_profile(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend and impressions by local weekday and hour of day, with each slot's
    share of the total."""
    t = SourceTables(spark, data_dir)
    rows = t.hourly.where(F.col("partner_id").isin(list(cfg.partners))).select(
        dates.local_time("report_hour_utc", cfg.local_zone).alias("lt"), "partner_cost_usd", "impression_count"
    )
    slots = rows.groupBy(
        weekday_monday_first(F.to_date("lt")).alias("weekday"), F.hour("lt").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
        count_sum("impression_count").alias("impression_count"),
    )
    # At most 7 x 24 grouped rows meet in the share window.
    return slots.select("*", share_of("partner_cost_usd").alias("share"))


def cost_structure_monthly(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly advertiser, partner, media and data cost in USD with media and
    data shares of partner cost."""
    rows = scoped_rows(SourceTables(spark, data_dir).hourly, cfg)
    monthly = rows.groupBy(F.year("local_date").alias("year"), F.month("local_date").alias("month")).agg(
        *[money_sum(c).alias(c) for c in ("advertiser_cost_usd", "partner_cost_usd", "media_cost_usd", "data_cost_usd")]
    )
    return monthly.select(
        "*",
        labels.ratio(F.col("media_cost_usd"), F.col("partner_cost_usd")).alias("media_share"),
        labels.ratio(F.col("data_cost_usd"), F.col("partner_cost_usd")).alias("data_share"),
    )


def device_type_spend_share(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly partner spend by device type with its share of the month."""
    t = SourceTables(spark, data_dir)
    # Group by id first; the device lookup then meets one row per (month, id).
    by_id = (
        scoped_rows(t.hourly, cfg)
        .groupBy(F.year("local_date").alias("year"), F.month("local_date").alias("month"), "device_type_id")
        .agg(F.sum("partner_cost_usd").alias("usd"))
    )
    names = prepare_lookups(t, cfg).device_names
    monthly = (
        by_id.join(names, "device_type_id", "left")
        .groupBy("year", "month", "device_type_name")
        .agg(money_sum("usd").alias("partner_cost_usd"))
    )
    return monthly.select("*", share_of("partner_cost_usd", "year", "month").alias("share"))


def marketplace_deal_spend(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly spend by marketplace name and by whether a private deal was used."""
    t = SourceTables(spark, data_dir)
    by_id = (
        scoped_rows(t.hourly, cfg)
        .groupBy(
            F.year("local_date").alias("year"),
            F.month("local_date").alias("month"),
            "marketplace_id",
            F.col("deal_id").isNotNull().alias("has_deal"),
        )
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("partner_cost_usd").alias("usd"),
            F.sum("impression_count").alias("impressions"),
        )
    )
    names = prepare_lookups(t, cfg).marketplace_names
    return (
        by_id.join(names, "marketplace_id", "left")
        .groupBy("year", "month", "marketplace_name", "has_deal")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            money_sum("usd").alias("partner_cost_usd"),
            count_sum("impressions").alias("impression_count"),
        )
    )


def market_type_by_deal(marketplace_name: Column, deal_id: Column) -> Column:
    """Market type from the deal and marketplace: a private deal first, then an
    open marketplace, else unknown."""
    return (
        F.when(deal_id.isNotNull(), F.lit("Private deal"))
        .when(marketplace_name.isNotNull(), F.lit("Open marketplace"))
        .otherwise(F.lit("Unknown"))
    )


def market_type_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily spend and delivery of the reported partners split by market type,
    derived from the marketplace name and deal id; ``cfg.market_type`` overrides
    the default rule."""
    t = SourceTables(spark, data_dir)
    typing = cfg if cfg.market_type else cfg.with_(market_type=market_type_by_deal)
    # The default rule asks only whether there is a deal; a rule of the caller's may read its id.
    deal = F.col("deal_id") if cfg.market_type else F.when(F.col("deal_id").isNotNull(), F.lit("deal"))
    by_id = (
        scoped_rows(t.hourly, cfg)
        .groupBy("local_date", "marketplace_id", deal.alias("deal"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("partner_cost_usd").alias("usd"),
            F.sum("partner_cost_local").alias("local"),
            F.sum("impression_count").alias("impressions"),
        )
    )
    names = prepare_lookups(t, cfg).marketplace_names
    typed = by_id.join(names, "marketplace_id", "left").withColumn("market_type", market_type_column(typing, "deal"))
    daily = typed.groupBy("local_date", "market_type").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        money_sum("usd").alias("partner_cost_usd"),
        money_sum("local").alias("partner_cost_local"),
        count_sum("impressions").alias("impression_count"),
    )
    return daily.select("*", share_of("partner_cost_usd", "local_date").alias("share_of_day"))


def top_advertisers_by_month(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, top: int = 10
) -> DataFrame:
    """The ``top`` advertisers by partner spend in each local month, with their
    share of the month."""
    t = SourceTables(spark, data_dir)
    totals = (
        scoped_rows(t.hourly, cfg)
        .groupBy(F.year("local_date").alias("year"), F.month("local_date").alias("month"), "advertiser_id")
        .agg(money_sum("partner_cost_usd").alias("partner_cost_usd"))
    )
    # Ranked apart from the month's total, so each task keeps its own top rows only.
    order = Window.partitionBy("year", "month").orderBy(F.col("partner_cost_usd").desc(), F.col("advertiser_id").asc())
    months = totals.groupBy("year", "month").agg(F.sum("partner_cost_usd").alias("month_usd"))
    ranked = (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(months, ["year", "month"])
        .withColumn("share", labels.ratio(F.col("partner_cost_usd"), F.col("month_usd")))
    )
    names = prepare_lookups(t, cfg).advertiser_names
    return ranked.join(names, "advertiser_id", "left").select(
        "year", "month", "rank", "advertiser_id", "advertiser_name", "partner_cost_usd", "share"
    )


def top_campaigns_per_media(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, top: int = 5
) -> DataFrame:
    """The ``top`` campaigns by partner spend per media label and local quarter."""
    fact = build_daily_fact(spark, data_dir, cfg).where(F.col("campaign_id").isNotNull())
    totals = fact.groupBy("year", "quarter", "media", "campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"), money_sum("partner_cost_usd").alias("partner_cost_usd")
    )
    w = Window.partitionBy("year", "quarter", "media").orderBy(
        F.col("partner_cost_usd").desc(), F.col("campaign_id").asc()
    )
    return (
        totals.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("year", "quarter", "media", "rank", "campaign_id", "campaign_name", "partner_cost_usd")
    )


def campaign_flight_dates(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last local day of delivery per campaign, active days and
    total spend and impressions, over all partners."""
    t = SourceTables(spark, data_dir)
    # Day-level pre-aggregation bounds each campaign's group by its active days,
    # however many hourly rows a hot campaign has.
    days = (
        with_local_date(t.hourly.where(F.col("campaign_id").isNotNull()), cfg)
        .groupBy("campaign_id", "local_date")
        .agg(F.sum("partner_cost_usd").alias("usd"), F.sum("impression_count").alias("impressions"))
    )
    flights = days.groupBy("campaign_id").agg(
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        money_sum("usd", zero=False).alias("partner_cost_usd"),
        count_sum("impressions", zero=False).alias("impression_count"),
    )
    names = prepare_lookups(t, cfg).campaign_labels.select("campaign_id", "campaign_name")
    return flights.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "first_date", "last_date", "active_days", "partner_cost_usd", "impression_count"
    )


def idle_campaigns(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    window_start: dt.date = dt.date(2025, 4, 1),
    window_end: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Campaigns that delivered before the window but not in it, over all partners."""
    t = SourceTables(spark, data_dir)
    d = F.col("local_date")
    activity = (
        with_local_date(t.hourly.where(F.col("campaign_id").isNotNull()), cfg)
        .groupBy("campaign_id")
        .agg(
            F.max("local_date").alias("last_date"),
            F.max((d < dates.date_lit(window_start)).cast("int")).alias("before"),
            F.max(d.between(dates.date_lit(window_start), dates.date_lit(window_end)).cast("int")).alias("inside"),
        )
        .where((F.col("before") == 1) & (F.col("inside") == 0))
    )
    return t.campaigns.join(activity, "campaign_id", "inner").select(
        "campaign_id", "campaign_name", "advertiser_id", "last_date"
    )


def media_channel_monthly_mix(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly spend and impressions by media and channel with each pair's
    share of the month's spend."""
    fact = build_daily_fact(spark, data_dir, cfg)
    mix = fact.groupBy("year", "month", "media", "channel").agg(
        money_sum("partner_cost_usd", zero=False).alias("partner_cost_usd"),
        count_sum("impression_count", zero=False).alias("impression_count"),
    )
    return mix.select("*", share_of("partner_cost_usd", "year", "month").alias("share"))


def delivery_metrics_by_media(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly CTR, CPM, CPC and CPA by media label."""
    fact = build_daily_fact(spark, data_dir, cfg)
    m = fact.groupBy("year", "month", "media").agg(
        count_sum("impression_count").alias("impressions"),
        count_sum("click_count").alias("clicks"),
        count_sum("custom_cpa_conversion").alias("conversions"),
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
    )
    cost = F.col("partner_cost_usd")
    return m.select(
        "*",
        labels.ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        labels.ratio(cost * F.lit(1000), F.col("impressions")).alias("cpm"),
        labels.ratio(cost, F.col("clicks")).alias("cpc"),
        labels.ratio(cost, F.col("conversions")).alias("cpa"),
    )


def unclassified_media_spend(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns whose fact rows fall to the default media label, with the
    spend the media rules miss."""
    fact = build_daily_fact(spark, data_dir, cfg).where(F.col("media") == F.lit(cfg.media.default))
    return fact.groupBy("campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("ad_group_id").alias("ad_groups"),
        money_sum("partner_cost_usd").alias("partner_cost_usd"),
    )


def ctv_promotion_impact(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly CTV/OTT spend with the connected-TV campaign rule off and on."""
    t = SourceTables(spark, data_dir)
    label = F.lit(cfg.channel.streaming_label)

    def monthly(promote: bool, name: str) -> DataFrame:
        fact = daily_fact_for_range(t, cfg, cfg.history_start, cfg.history_end, promote_ctv=promote)
        return fact.groupBy("year", "month").agg(
            money_sum_when(F.col("channel") == label, "partner_cost_usd").alias(name)
        )

    both = monthly(False, "ctv_usd_off").join(monthly(True, "ctv_usd_on"), ["year", "month"], "full")
    return both.select(
        "year",
        "month",
        "ctv_usd_off",
        "ctv_usd_on",
        (F.col("ctv_usd_on") - F.col("ctv_usd_off")).cast(schemas.MONEY).alias("moved_usd"),
    )


def money_sum_when(cond: Column, col: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(schemas.MONEY)


def mixed_media_campaigns(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns whose ad groups fall under more than one media label."""
    pairs = classify_media(spark, data_dir, cfg).where(F.col("campaign_id").isNotNull())
    per = pairs.groupBy("campaign_id").agg(
        F.array_sort(F.collect_set("media")).alias("labels"),
        F.countDistinct("ad_group_id").alias("ad_groups"),
    )
    return per.select(
        "campaign_id", F.size("labels").cast("bigint").alias("media_count"), "labels", "ad_groups"
    ).where(F.col("media_count") >= 2)


def daily_yoy_spend(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Daily USD spend beside the same calendar date a year earlier."""
    t = SourceTables(spark, data_dir)
    rows = scoped_rows(t.hourly, cfg, dates.shift_years(start, -1), end)
    daily = rows.groupBy("local_date").agg(money_sum("partner_cost_usd").alias("usd"))
    current = daily.where(F.col("local_date").between(dates.date_lit(start), dates.date_lit(end))).withColumn(
        "prior_date", F.add_months("local_date", -12)
    )
    prior = daily.select(F.col("local_date").alias("prior_date"), F.col("usd").alias("prior_usd"))
    joined = current.join(prior, "prior_date", "left")
    prior_usd = F.coalesce(F.col("prior_usd"), F.lit(0)).cast(schemas.MONEY)
    return joined.select(
        "local_date",
        "usd",
        "prior_date",
        prior_usd.alias("prior_usd"),
        labels.growth(F.col("usd"), prior_usd).alias("yoy"),
    )


def daily_ytd_pacing(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """For every day of the year so far, year-to-date spend against the same
    point last year and against whole-month budget to date."""
    t = SourceTables(spark, data_dir)
    prior_start = dates.shift_years(start, -1)
    rows = scoped_rows(t.hourly, cfg, prior_start, end)
    daily = rows.groupBy("local_date").agg(F.sum("partner_cost_usd").alias("usd"))
    # A calendar of the two ranges (bounded by the parameters, not the data).
    cal = spark.range(1).select(
        F.explode(F.sequence(dates.date_lit(prior_start), dates.date_lit(end))).alias("local_date")
    )
    filled = cal.join(daily, "local_date", "left").select(
        "local_date", F.coalesce(F.col("usd"), F.lit(0)).alias("usd")
    )
    # Running sums within each year; partitions hold at most one year of days.
    yw = Window.partitionBy(F.year("local_date")).orderBy("local_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.where(
        F.col("local_date").between(dates.date_lit(prior_start), dates.date_lit(dates.shift_years(end, -1)))
        | F.col("local_date").between(dates.date_lit(start), dates.date_lit(end))
    ).select("local_date", F.sum("usd").over(yw).alias("ytd"))
    cur = cum.where(F.col("local_date") >= dates.date_lit(start))
    prior = cum.where(F.col("local_date") < dates.date_lit(start)).select(
        F.col("local_date").alias("prior_day"), F.col("ytd").alias("prior_ytd")
    )
    paced = cur.withColumn("prior_day", F.add_months("local_date", -12)).join(prior, "prior_day", "left")
    budget = (
        t.budget.where((F.col("year") == start.year) & F.col("month").between(1, 12))
        .groupBy("month")
        .agg(F.sum("partner_cost_usd").alias("b"))
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    mw = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Twelve rows: the cumulative monthly budget of the year.
    to_date = months.join(budget, "month", "left").select(
        "month", F.coalesce(F.sum("b").over(mw), F.lit(0)).cast(schemas.MONEY).alias("budget_to_date")
    )
    out = paced.join(F.broadcast(to_date), F.month("local_date") == to_date["month"], "left")
    ytd = F.col("ytd").cast(schemas.MONEY)
    prior_ytd = F.coalesce(F.col("prior_ytd"), F.lit(0)).cast(schemas.MONEY)
    return out.select(
        "local_date",
        ytd.alias("ytd_usd"),
        prior_ytd.alias("prior_ytd_usd"),
        labels.growth(ytd, prior_ytd).alias("yoy"),
        "budget_to_date",
        labels.achievement(ytd, F.col("budget_to_date")).alias("achievement"),
    )


def quarterly_partner_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quarterly spend and delivery per partner, all partners, with growth over
    the calendar quarter just before."""
    t = SourceTables(spark, data_dir)
    q = (
        with_local_date(t.hourly, cfg)
        .groupBy("partner_id", F.year("local_date").alias("year"), F.quarter("local_date").alias("quarter"))
        .agg(
            money_sum("partner_cost_usd").alias("partner_cost_usd"),
            money_sum("partner_cost_local").alias("partner_cost_local"),
            count_sum("impression_count").alias("impression_count"),
            count_sum("click_count").alias("click_count"),
        )
        .withColumn("qidx", F.col("year") * 4 + F.col("quarter") - 1)
    )
    # A partner has one row per quarter by now; the frame holds the quarter before, if it delivered.
    before = Window.partitionBy("partner_id").orderBy("qidx").rangeBetween(-1, -1)
    names = prepare_lookups(t, cfg).partner_names
    joined = q.withColumn("prev_quarter_usd", F.first("partner_cost_usd").over(before)).join(names, "partner_id", "left")
    return joined.select(
        "partner_id",
        "year",
        "quarter",
        "partner_name",
        "partner_cost_usd",
        "partner_cost_local",
        "impression_count",
        "click_count",
        "prev_quarter_usd",
        labels.growth(F.col("partner_cost_usd"), F.col("prev_quarter_usd")).alias("qoq"),
    )


def monthly_yoy_by_partner(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each reported partner's monthly USD spend beside the same month a year
    earlier, with growth."""
    t = SourceTables(spark, data_dir)
    m = (
        scoped_rows(t.hourly, cfg)
        .groupBy("partner_id", F.year("local_date").alias("year"), F.month("local_date").alias("month"))
        .agg(money_sum("partner_cost_usd").alias("partner_cost_usd"))
    )
    # A partner has one row per month by now; the frame holds the month a year earlier, if it delivered.
    year_before = Window.partitionBy("partner_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    return m.withColumn("prior_year_usd", F.first("partner_cost_usd").over(year_before)).select(
        "partner_id",
        "year",
        "month",
        "partner_cost_usd",
        "prior_year_usd",
        labels.growth(F.col("partner_cost_usd"), F.col("prior_year_usd")).alias("yoy"),
    )


def data_freshness(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest local date with reported delivery beside the latest refresh time;
    no row when no refresh was ever logged."""
    t = SourceTables(spark, data_dir)
    latest = scoped_rows(t.hourly, cfg).agg(F.date_format(F.max("local_date"), "yyyy-MM-dd").alias("d"))
    stamps = t.refresh_stamps.agg(F.count(F.lit(1)).alias("n"), F.max("last_updated").alias("m"))
    return stamps.where(F.col("n") > 0).select(
        latest.scalar().alias("latest_data_date"),
        F.coalesce(F.col("m"), F.lit(labels.EM_DASH)).alias("updated_at"),
    )
