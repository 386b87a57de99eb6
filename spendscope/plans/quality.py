"""Data-quality jobs over the hourly source, the dimensions and the budget.

Checks that look at several id columns stack them into (dimension, id) rows
with ``inline`` so a single scan and a single shuffle answer all of them;
rows are grouped by id before they meet a dimension table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import dates, labels
from spendscope.operators.dimensions import prepare_lookups
from spendscope.operators.fact import extract_hourly
from spendscope.plans.common import run_folder, scoped_rows, with_local_date
from spendscope.plans.reports import money_sum
from spendscope.sources.tables import SourceTables

HOURLY_COLUMNS = tuple(schemas.HOURLY.fieldNames())
ID_COLUMNS = (
    ("partner", "partner_id", "partners"),
    ("advertiser", "advertiser_id", "advertisers"),
    ("campaign", "campaign_id", "campaigns"),
    ("ad_group", "ad_group_id", "ad_groups"),
    ("marketplace", "marketplace_id", "marketplaces"),
    ("device_type", "device_type_id", "device_types"),
)


def as_text(c: Column) -> Column:
    """Ids as text; integers in plain decimal."""
    return c.cast("string")


OUTCOMES = ("missing_hour", "missing_partner", "not_whole_hour", "accepted")


def hourly_outcome() -> Column:
    """First applicable outcome of a source row: missing_hour, missing_partner,
    not_whole_hour, otherwise accepted."""
    ts = F.col("report_hour_utc")
    partner = F.col("partner_id")
    # Rebuilt from its own calendar fields, so no session time zone is involved.
    whole_hour = ts == F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return (
        F.when(ts.isNull(), F.lit("missing_hour"))
        .when(partner.isNull() | (F.trim(partner) == F.lit("")), F.lit("missing_partner"))
        .when(~whole_hour, F.lit("not_whole_hour"))
        .otherwise(F.lit("accepted"))
    )


def outcome_counts(checked: DataFrame) -> DataFrame:
    return checked.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("partner_cost_usd").alias("partner_cost_usd")
    )


def split_hourly(hourly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with their outcome)."""
    checked = hourly.withColumn("outcome", hourly_outcome())
    accepted = checked.where(F.col("outcome") == "accepted").drop("outcome")
    quarantined = checked.where(F.col("outcome") != "accepted")
    return accepted, quarantined


def validate_hourly_source(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Load hourly delivery with its declared schema, write rows that cannot be
    placed in time or by partner to a new quarantine folder with their outcome,
    and count rows and spend per outcome. A folder that holds an earlier run's
    rows fails the job, so no row is quarantined twice."""
    t = SourceTables(spark, data_dir)
    _, quarantined = split_hourly(t.hourly)
    target = quarantine_dir or run_folder(spark, "hourly_quarantine")
    quarantined.write.parquet(target)
    return outcome_counts(t.hourly.withColumn("outcome", hourly_outcome()))


def repeated_rows(hourly: DataFrame) -> DataFrame:
    """Rows stored more than once (all columns equal, NULL equal to NULL) with
    their number of copies: one scan and one shuffle."""
    return hourly.groupBy(*HOURLY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def hourly_duplicate_rows(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly rows stored more than once (all columns equal, NULL equal to
    NULL), with their number of copies."""
    return repeated_rows(SourceTables(spark, data_dir).hourly)


ROW_CHECKS = (
    "null_campaign",
    "null_ad_group",
    "unknown_ad_group",
    "unknown_device",
    "unknown_channel",
    "negative_cost",
    "all_costs_null",
    "null_impressions",
    "extra_copy",
    "late_1d",
)


def hourly_quality_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and partner spend carrying each known defect of the hourly source;
    every check is judged independently and all ten are reported.

    Row-level checks are summed per (ad group id, device type id) in one scan;
    the two dimension lookups then meet only those grouped rows. Extra copies
    come from ``repeated_rows``.
    """
    t = SourceTables(spark, data_dir)
    hourly = t.hourly
    costs_null = None
    for c in schemas.COST_COLUMNS:
        costs_null = F.col(c).isNull() if costs_null is None else costs_null & F.col(c).isNull()
    row_level = {
        "null_campaign": F.col("campaign_id").isNull(),
        "null_ad_group": F.col("ad_group_id").isNull(),
        "unknown_channel": F.col("channel_id").isNull() | ~F.col("channel_id").between(0, 7),
        "negative_cost": F.coalesce(F.col("partner_cost_usd") < 0, F.lit(False)),
        "all_costs_null": costs_null,
        "null_impressions": F.col("impression_count").isNull(),
        "late_1d": F.coalesce(F.col("loaded_at") > F.col("report_hour_utc") + F.expr("INTERVAL 24 HOURS"), F.lit(False)),
    }
    aggs = [F.count(F.lit(1)).alias("all_rows"), F.sum("partner_cost_usd").alias("all_usd")]
    for name, cond in row_level.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"{name}_rows"))
        aggs.append(F.sum(F.when(cond, F.col("partner_cost_usd"))).alias(f"{name}_usd"))
    per_key = hourly.groupBy("ad_group_id", "device_type_id").agg(*aggs)
    lookups = prepare_lookups(t, cfg)
    known_groups = lookups.ad_group_labels.select("ad_group_id", F.lit(True).alias("known_ad_group"))
    known_devices = lookups.device_names.select("device_type_id", F.lit(True).alias("known_device"))
    keyed = per_key.join(known_groups, "ad_group_id", "left").join(known_devices, "device_type_id", "left")
    key_checks = {
        "unknown_ad_group": F.col("ad_group_id").isNotNull() & F.col("known_ad_group").isNull(),
        "unknown_device": F.col("known_device").isNull(),
    }
    totals = []
    for name in row_level:
        totals.append(F.sum(f"{name}_rows").alias(f"{name}_rows"))
        totals.append(F.sum(f"{name}_usd").alias(f"{name}_usd"))
    for name, cond in key_checks.items():
        totals.append(F.sum(F.when(cond, F.col("all_rows"))).alias(f"{name}_rows"))
        totals.append(F.sum(F.when(cond, F.col("all_usd"))).alias(f"{name}_usd"))
    wide = keyed.agg(*totals)
    extra = repeated_rows(hourly).agg(
        F.sum(F.col("copies") - 1).alias("extra_copy_rows"),
        F.sum(F.col("partner_cost_usd") * (F.col("copies") - 1)).alias("extra_copy_usd"),
    )
    # Both aggregates are single rows; read the duplicate totals as scalar subqueries.
    extra_rows = extra.select("extra_copy_rows").scalar()
    extra_usd = extra.select("extra_copy_usd").scalar()
    cells = []
    for name in ROW_CHECKS:
        rows_col = extra_rows if name == "extra_copy" else F.col(f"{name}_rows")
        usd_col = extra_usd if name == "extra_copy" else F.col(f"{name}_usd")
        cells.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.coalesce(rows_col, F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(usd_col, F.lit(0)).cast(schemas.MONEY).alias("partner_cost_usd"),
            )
        )
    return wide.select(F.inline(F.array(*cells)))


def stacked_ids(hourly: DataFrame) -> DataFrame:
    """One row per (hourly row, id column): dimension, id as text, spend."""
    cells = [F.struct(F.lit(dim).alias("dimension"), as_text(F.col(col)).alias("id")) for dim, col, _ in ID_COLUMNS]
    return hourly.select("partner_cost_usd", F.inline(F.array(*cells)))


def stacked_dimension_ids(t: SourceTables) -> DataFrame:
    frames = [
        t.table(table).select(F.lit(dim).alias("dimension"), as_text(F.col(col)).alias("id"))
        for dim, col, table in ID_COLUMNS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionAll(f)
    return out


def orphan_dimension_keys(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids in hourly delivery that are missing from their dimension table, with
    the rows and spend they carry."""
    t = SourceTables(spark, data_dir)
    per_id = (
        stacked_ids(t.hourly)
        .where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum("partner_cost_usd").alias("partner_cost_usd"))
    )
    known = stacked_dimension_ids(t).where(F.col("id").isNotNull())
    return per_id.join(known, ["dimension", "id"], "left_anti")


def dimension_duplicate_keys(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dimension ids held by more than one row of their table."""
    t = SourceTables(spark, data_dir)
    return (
        stacked_dimension_ids(t)
        .where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


HIERARCHY_LEVELS = (
    ("ad_group_campaign", "ad_group_id", "campaign_id", "ad_groups"),
    ("campaign_advertiser", "campaign_id", "advertiser_id", "campaigns"),
    ("advertiser_partner", "advertiser_id", "partner_id", "advertisers"),
)


def hierarchy_mismatches(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly rows whose reported parent id disagrees with the parent recorded
    in the dimension tables, per level, child and reported parent."""
    t = SourceTables(spark, data_dir)
    cells = [
        F.struct(F.lit(level).alias("level"), F.col(child).alias("child_id"), F.col(parent).alias("reported_parent_id"))
        for level, child, parent, _ in HIERARCHY_LEVELS
    ]
    reported = (
        t.hourly.select("partner_cost_usd", F.inline(F.array(*cells)))
        .where(F.col("child_id").isNotNull())
        .groupBy("level", "child_id", "reported_parent_id")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum("partner_cost_usd").alias("partner_cost_usd"))
    )
    recorded = None
    for level, child, parent, table in HIERARCHY_LEVELS:
        f = t.table(table).select(
            F.lit(level).alias("level"), F.col(child).alias("child_id"), F.col(parent).alias("dimension_parent_id")
        )
        recorded = f if recorded is None else recorded.unionAll(f)
    joined = reported.join(recorded, ["level", "child_id"], "inner").where(
        ~F.col("reported_parent_id").eqNullSafe(F.col("dimension_parent_id"))
    )
    return joined.select("level", "child_id", "reported_parent_id", "dimension_parent_id", "rows", "partner_cost_usd")


def late_arrivals_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per local delivery day: rows, rows loaded more than a day late, their
    spend, and the longest delay in hours."""
    t = SourceTables(spark, data_dir)
    rows = with_local_date(t.hourly, cfg)
    late = F.col("loaded_at") > F.col("report_hour_utc") + F.expr("INTERVAL 24 HOURS")
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("report_hour_utc"), F.col("loaded_at")).cast("double") / F.lit(
        3.6e9
    )
    return rows.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("partner_cost_usd"))), F.lit(0)).cast(schemas.MONEY).alias(
            "late_partner_cost_usd"
        ),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def dimension_name_issues(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per dimension: names that are missing, padded, non-ASCII or longer than
    100 characters."""
    t = SourceTables(spark, data_dir)
    frames = [
        t.table(table).select(F.lit(label).alias("dimension"), F.col(name_col).alias("name"))
        for table, (label, _, name_col) in schemas.DIMENSIONS.items()
    ]
    names = frames[0]
    for f in frames[1:]:
        names = names.unionAll(f)
    n = F.col("name")
    return names.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(n.isNull(), 1)).alias("null_names"),
        F.count(F.when(n.startswith(" ") | n.endswith(" "), 1)).alias("padded"),
        F.count(F.when(n.rlike("[^\\x00-\\x7F]"), 1)).alias("non_ascii"),
        F.count(F.when(F.char_length(n) > 100, 1)).alias("long_names"),
    )


def implied_exchange_rates(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yen-per-dollar rate implied by each advertiser's monthly partner cost."""
    t = SourceTables(spark, data_dir)
    rows = with_local_date(
        t.hourly.where(F.col("partner_cost_usd").isNotNull() & F.col("partner_cost_local").isNotNull()), cfg
    )
    m = rows.groupBy("advertiser_id", F.year("local_date").alias("year"), F.month("local_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("partner_cost_usd").cast(schemas.MONEY).alias("usd"),
        F.sum("partner_cost_local").cast(schemas.MONEY).alias("local"),
    )
    return m.select("*", labels.ratio(F.col("local"), F.col("usd")).alias("rate"))


def budget_month_audit(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every month between the first and last budget month, with its lines,
    amounts and status: missing, repeated, zero or ok."""
    budget = SourceTables(spark, data_dir).budget.where(F.col("month").between(1, 12))
    idx = F.col("year") * 12 + F.col("month") - 1
    per_month = budget.groupBy(idx.alias("idx")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("partner_cost_usd").cast(schemas.MONEY).alias("usd"),
        F.sum("partner_cost_local").cast(schemas.MONEY).alias("local"),
    )
    span = per_month.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    audit = months.join(per_month, "idx", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(lines == 0, "missing").when(lines > 1, "repeated").when(F.col("usd") == 0, "zero").otherwise("ok")
    )
    return audit.select(
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.col("idx") % 12 + 1).cast("int").alias("month"),
        lines.alias("lines"),
        "usd",
        "local",
        status.alias("status"),
    )


def restated_days(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    loaded_by: dt.datetime = dt.datetime(2025, 3, 31),
) -> DataFrame:
    """Local days whose reported spend changed after a past load time because
    late rows arrived, with the spend before and after."""
    t = SourceTables(spark, data_dir)
    cutoff = F.lit(loaded_by.isoformat(sep=" ")).cast("timestamp_ntz")
    last_day = (loaded_by - dt.timedelta(days=1)).date()
    before = t.hourly.where(F.col("report_hour_utc") < dates.utc_bound(last_day + dt.timedelta(days=1), cfg.local_zone))
    rows = scoped_rows(before, cfg)
    on_time = F.col("loaded_at") <= cutoff
    days = rows.groupBy("local_date").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("partner_cost_usd"))), F.lit(0)).cast(schemas.MONEY).alias("as_of_usd"),
        money_sum("partner_cost_usd").alias("final_usd"),
        F.count(F.when(~on_time, 1)).alias("late_rows"),
    )
    return days.where(F.col("late_rows") > 0).select(
        "local_date",
        "as_of_usd",
        "final_usd",
        (F.col("final_usd") - F.col("as_of_usd")).cast(schemas.MONEY).alias("delta_usd"),
        "late_rows",
    )


def scan_budget(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly budget with its declared schema; a missing source gives a
    typed empty budget and a warning."""
    return SourceTables(spark, data_dir).budget


def missing_delivery_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unbroken stretches of UTC hours without any row of a reported partner, over the
    stored range of local days. They point at missed loads before the fact is built.

    Rows shrink to one per partner and hour before they are put in order, so a task
    sorts no more rows than the range has hours."""
    ts, one_hour = F.col("report_hour_utc"), F.expr("INTERVAL 1 HOUR")
    start = dates.utc_bound(cfg.history_start, cfg.local_zone)
    end = dates.utc_bound(cfg.history_end + dt.timedelta(days=1), cfg.local_zone)
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    kept = extract_hourly(SourceTables(spark, data_dir).hourly, cfg, cfg.history_start, cfg.history_end)
    covered = kept.select("partner_id", hour.alias("hour")).distinct()
    # The hours just outside the range close the stretches at its ends.
    partners = spark.createDataFrame([(p,) for p in cfg.partners], "partner_id string")
    edges = partners.select("partner_id", F.explode(F.array(start - one_hour, end)).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("partner_id").orderBy("hour"))
    steps = covered.unionByName(edges).withColumn("next", following)
    hours = F.date_diff("next", "hour") * 24 + F.hour("next") - F.hour("hour") - 1
    return steps.select(
        "partner_id",
        (F.col("hour") + one_hour).alias("first_hour"),
        (F.col("next") - one_hour).alias("last_hour"),
        hours.cast("bigint").alias("hours"),
    ).where(F.col("hours") > 0)
