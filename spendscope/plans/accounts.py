"""Reports for the people who run advertiser accounts and campaigns: billing,
pacing against a campaign's own budget, growth drivers and peer comparison."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import classify, dates, labels
from spendscope.operators.dimensions import prepare_lookups, with_media
from spendscope.operators.periods import Period
from spendscope.plans.common import scoped_rows, with_local_date
from spendscope.plans.reports import count_sum, money_sum
from spendscope.sources.tables import SourceTables


def media_rule_coverage(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and spend labelled by each step of the media rules, so that rules
    which carry little or nothing stand out."""
    t = SourceTables(spark, data_dir)
    lookups = prepare_lookups(t, cfg)
    pairs = (
        scoped_rows(t.hourly, cfg)
        .groupBy("ad_group_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("delivery_rows"), money_sum("partner_cost_usd").alias("partner_cost_usd"))
        .join(lookups.ad_group_labels, "ad_group_id", "left")
        .join(lookups.campaign_labels, "campaign_id", "left")
    )
    by_id = classify.media_by_campaign_id(F.col("campaign_id"), cfg.media)
    step = (
        F.when(F.col("ad_group_media").isNotNull(), "ad_group_name")
        .when(F.col("campaign_name_media").isNotNull(), "campaign_name")
        .when(by_id.isNotNull(), "campaign_id")
        .otherwise("default")
    )
    media = classify.media_label_of("ad_group_media", "campaign_name_media", "campaign_id", cfg.media)
    by_rule = pairs.groupBy(step.alias("rule_step"), media.alias("media")).agg(
        F.sum("delivery_rows").alias("delivery_rows"), money_sum("partner_cost_usd").alias("partner_cost_usd")
    )
    # One row per rule: the windows see as many rows as there are rules.
    total = F.sum("partner_cost_usd").over(Window.partitionBy())
    of_step = F.sum("partner_cost_usd").over(Window.partitionBy("rule_step"))
    return by_rule.select(
        "*",
        labels.ratio(F.col("partner_cost_usd"), total).alias("spend_share"),
        labels.ratio(of_step, total).alias("step_share"),
    )


def yoy_change_drivers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date spend per advertiser beside the same days last year, with the
    growth points each advertiser adds to the total."""
    t = SourceTables(spark, data_dir)
    ytd = Period("YTD", dates.period_start(cfg.as_of, "YTD"), cfg.as_of)
    current = dates.local_days_predicate("report_hour_utc", ytd.start, ytd.end, cfg.local_zone)
    previous = dates.local_days_predicate("report_hour_utc", ytd.prev_start, ytd.prev_end, cfg.local_zone)
    usd = F.col("partner_cost_usd")
    spend = (
        t.hourly.where(F.col("partner_id").isin(list(cfg.partners)) & (current | previous))
        .select("advertiser_id", current.alias("is_current"), usd)
        .withColumns({"now": F.when(F.col("is_current"), usd), "before": F.when(~F.col("is_current"), usd)})
        .groupBy("advertiser_id")
        .agg(
            money_sum("now").alias("current_usd"),
            money_sum("before").alias("previous_usd"),
            F.max("is_current").alias("delivers"),
            F.min("is_current").alias("is_new"),
        )
        .withColumn("change_usd", (F.col("current_usd") - F.col("previous_usd")).cast("decimal(24,6)"))
    )
    total = spend.agg(F.sum("previous_usd").alias("total")).scalar()
    change = F.col("change_usd")
    status = (
        F.when(F.col("is_new"), "new")
        .when(~F.col("delivers"), "lost")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("unchanged")
    )
    return spend.join(prepare_lookups(t, cfg).advertiser_names, "advertiser_id", "left").select(
        "advertiser_id",
        "advertiser_name",
        "current_usd",
        "previous_usd",
        "change_usd",
        status.alias("status"),
        labels.achievement(change, total).alias("growth_points"),
    )


def campaign_peer_benchmark(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price per thousand impressions and click rate of each campaign beside the
    median campaign on the same media in the same quarter."""
    t = SourceTables(spark, data_dir)
    sums = {
        "partner_cost_usd": money_sum("partner_cost_usd"),
        "impressions": count_sum("impressions"),
        "clicks": count_sum("clicks"),
    }
    peers = ["year", "quarter", "media"]
    grouped = (
        scoped_rows(t.hourly, cfg)
        .where(F.col("campaign_id").isNotNull())
        .withColumnsRenamed({"impression_count": "impressions", "click_count": "clicks"})
        .groupBy(
            F.year("local_date").alias("year"), F.quarter("local_date").alias("quarter"), "ad_group_id", "campaign_id"
        )
        .agg(*[total.alias(name) for name, total in sums.items()])
    )
    campaigns = (
        with_media(grouped, prepare_lookups(t, cfg), cfg)
        .groupBy(*peers, "campaign_id")
        .agg(*[total.alias(name) for name, total in sums.items()])
        .where(F.col("impressions") > 0)
        .withColumn("cpm", labels.ratio(F.col("partner_cost_usd"), F.col("impressions")) * F.lit(1000.0))
        .withColumn("ctr", labels.ratio(F.col("clicks"), F.col("impressions")))
    )
    medians = campaigns.groupBy(*peers).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.median("cpm").alias("median_cpm"),
        F.median("ctr").alias("median_ctr"),
    )
    return campaigns.join(medians, peers).select(
        *peers, "campaign_id", *sums, "cpm", "ctr", "campaigns", "median_cpm", "median_ctr"
    )


def campaign_budget_pacing(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each campaign's spend per month and to date against its own budget lines up
    to the end of the stored history, with a status band."""
    t = SourceTables(spark, data_dir)
    month = ["campaign_id", "year", "month"]
    spend = (
        with_local_date(t.hourly.where(F.col("campaign_id").isNotNull()), cfg)
        .groupBy("campaign_id", F.year("local_date").alias("year"), F.month("local_date").alias("month"))
        .agg(money_sum("partner_cost_usd").alias("spend_usd"))
    )
    last = cfg.history_end
    planned = (F.col("year") < last.year) | ((F.col("year") == last.year) & (F.col("month") <= last.month))
    budget = (
        t.campaign_budgets.where(F.col("campaign_id").isNotNull() & planned)
        .groupBy(*month)
        .agg(money_sum("partner_cost_usd").alias("budget_usd"))
    )
    # A campaign has one row per month here, so its running sums stay small.
    so_far = Window.partitionBy("campaign_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    paced = (
        spend.join(budget, month, "full")
        .withColumn("spend_usd", F.coalesce("spend_usd", F.lit(0)).cast("decimal(24,6)"))
        .withColumn("spend_to_date_usd", F.sum("spend_usd").over(so_far).cast("decimal(24,6)"))
        .withColumn("budget_to_date_usd", F.coalesce(F.sum("budget_usd").over(so_far), F.lit(0)).cast("decimal(24,6)"))
        .withColumn("pacing", labels.achievement(F.col("spend_to_date_usd"), F.col("budget_to_date_usd")))
    )
    return paced.join(t.campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left").select(
        *month,
        "campaign_name",
        "spend_usd",
        "budget_usd",
        "spend_to_date_usd",
        "budget_to_date_usd",
        "pacing",
        F.when(F.col("pacing").isNull(), "no_budget").otherwise(labels.period_band(F.col("pacing"))).alias("band"),
    )


def campaign_budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    pace_days: int = 14,
    stretch: float = 1.25,
) -> DataFrame:
    """How to move budget between the campaigns of an advertiser before the quarter
    of ``cfg.as_of`` ends.

    A campaign can still spend ``stretch`` times its daily spend of the last
    ``pace_days`` days on each day that is left. What it has left beyond that is
    spare; what it has too little is wanted. As much moves as both sides of an
    advertiser allow: from the campaigns with the most to spare, to those that spend
    fastest. So the changes of an advertiser add up to 0, and no campaign gets more
    than it can spend or gives what it needs. Campaigns without a budget line in
    the quarter or missing from the campaign table take no part; lines
    without an amount count as 0."""
    t = SourceTables(spark, data_dir)
    first, today = dates.quarter_start(cfg.as_of), cfg.as_of
    last = dates.month_end(dt.date(first.year, first.month + 2, 1))
    recent = today - dt.timedelta(days=pace_days - 1)
    in_quarter = (F.col("year") == first.year) & F.col("month").between(first.month, last.month)
    budgets = t.campaign_budgets.where(in_quarter).groupBy("campaign_id").agg(money_sum("partner_cost_usd").alias("budget_usd"))
    read = t.hourly.where(dates.local_days_predicate("report_hour_utc", min(first, recent), today, cfg.local_zone))
    on_or_after = lambda day: F.when(F.col("local_date") >= dates.date_lit(day), F.col("partner_cost_usd"))
    spend = (
        with_local_date(read, cfg)
        .groupBy("campaign_id")
        .agg(F.sum(on_or_after(first)).alias("spent"), F.sum(on_or_after(recent)).alias("recent"))
    )
    days_ahead = F.lit(Decimal(str(stretch)) * (last - today).days)
    none = F.lit(0).cast("decimal(24,6)")
    money = lambda column: F.coalesce(column, none).cast("decimal(24,6)")
    campaigns = (
        t.campaigns.select("advertiser_id", "campaign_id", "campaign_name")
        .join(budgets, "campaign_id")
        .join(spend, "campaign_id", "left")
        .withColumn("spent_usd", money(F.col("spent")))
        .withColumn("left_usd", money(F.greatest(F.col("budget_usd") - F.col("spent_usd"), none)))
        .withColumn("can_spend_usd", money(F.greatest(F.col("recent") * days_ahead / pace_days, none)))
        .withColumn("spare", money(F.greatest(F.col("left_usd") - F.col("can_spend_usd"), none)))
        .withColumn("wanted", money(F.greatest(F.col("can_spend_usd") - F.col("left_usd"), none)))
    )
    # One row per campaign by now, so an advertiser's rows are few.
    advertiser = Window.partitionBy("advertiser_id")
    moved = F.least(F.sum("spare").over(advertiser), F.sum("wanted").over(advertiser))

    def share(column: str, *order: Column) -> Column:
        """What of the moved amount falls to each campaign, in the given order."""
        up_to = F.sum(column).over(advertiser.orderBy(*order, "campaign_id").rowsBetween(Window.unboundedPreceding, 0))
        return F.least(F.greatest(F.col("moved") - (up_to - F.col(column)), none), F.col(column))

    change = share("wanted", F.desc("can_spend_usd")) - share("spare", F.desc("spare"))
    return campaigns.withColumn("moved", moved).select(
        "advertiser_id",
        "campaign_id",
        "campaign_name",
        "budget_usd",
        "spent_usd",
        "can_spend_usd",
        change.cast("decimal(24,6)").alias("change_usd"),
        (F.col("budget_usd") + change).cast("decimal(24,6)").alias("new_budget_usd"),
    )


def advertiser_billing_statements(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Monthly statements that bill every delivery row once. A statement closes at
    midnight UTC after its month; a row loaded later is an adjustment on the
    first statement still open when it arrived."""
    t = SourceTables(spark, data_dir)
    delivered = F.trunc("local_date", "month")
    # A row loaded at the very moment of closing still counts, hence the step back.
    open_at_load = F.trunc((F.col("loaded_at") - F.lit(dt.timedelta(microseconds=1))).cast("date"), "month")
    rows = with_local_date(t.hourly, cfg).select(
        "advertiser_id",
        "advertiser_cost_local",
        "advertiser_cost_usd",
        F.greatest(delivered, open_at_load).alias("statement_month"),
        (delivered < open_at_load).alias("is_late"),
    )
    late = F.col("is_late")
    split = {
        f"{kind}_{unit}": F.when(chosen, F.col(f"advertiser_cost_{unit}"))
        for unit in ("local", "usd")
        for kind, chosen in (("delivered", ~late), ("adjustment", late))
    }
    statements = (
        rows.withColumns(split)
        .groupBy("statement_month", "advertiser_id")
        .agg(*[money_sum(name).alias(name) for name in split], F.count_if(late).alias("adjustment_rows"))
    )
    names = prepare_lookups(t, cfg).advertiser_names
    return statements.join(names, "advertiser_id", "left").select(
        "statement_month", "advertiser_id", "advertiser_name", *split, "adjustment_rows"
    )


def advertiser_retention_cohorts(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Of the advertisers that started in the same local month, how many deliver in
    each further month up to the end of the stored range, and what they spend.

    Counts all partners. One scan: rows shrink to one per advertiser and month, then
    to one per cohort, which holds a cell for each month with delivery."""
    hourly = SourceTables(spark, data_dir).hourly
    end = dates.utc_bound(cfg.history_end + dt.timedelta(days=1), cfg.local_zone)
    month = F.trunc("local_date", "month")
    monthly = (
        with_local_date(hourly.where(F.col("report_hour_utc") < end), cfg)
        .groupBy("advertiser_id", month.alias("month"))
        .agg(F.sum("partner_cost_usd").alias("usd"))
    )

    def months_after(later: Column) -> Column:
        return ((F.year(later) - F.year("cohort_month")) * 12 + F.month(later) - F.month("cohort_month")).cast("int")

    first = F.min("month").over(Window.partitionBy("advertiser_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_after(F.col("month")).alias("step"))
        .agg(F.count(F.lit(1)).alias("active"), money_sum("usd").alias("usd"))
    )
    by_step = F.map_from_entries(F.collect_list(F.struct("step", F.struct("active", "usd")))).alias("cells")
    steps = F.sequence(F.lit(0), months_after(dates.date_lit(cfg.history_end)))
    rows = cells.groupBy("cohort_month").agg(by_step).select("*", F.explode(steps).alias("months_since"))
    cell, size = F.try_element_at("cells", F.col("months_since")), F.try_element_at("cells", F.lit(0))["active"]
    active = F.coalesce(cell["active"], F.lit(0))
    return rows.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_advertisers"),
        active.cast("bigint").alias("active_advertisers"),
        F.coalesce(cell["usd"], F.lit(0)).cast("decimal(24,6)").alias("partner_cost_usd"),
        (active / size).alias("retention"),
    )
