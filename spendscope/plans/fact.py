"""Daily-fact jobs: the fact itself, its variants, its source extract and the
classification tables behind its media and channel columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import classify
from spendscope.operators import fact as fact_ops
from spendscope.operators.dimensions import prepare_lookups, with_media
from spendscope.plans.common import run_folder
from spendscope.sources.tables import SourceTables


def fact_lookups(tables: SourceTables, cfg: ReportConfig):
    return prepare_lookups(tables, cfg)


def daily_fact_for_range(
    tables: SourceTables,
    cfg: ReportConfig,
    start: dt.date,
    end: dt.date,
    promote_ctv: bool = False,
    loaded_by: dt.datetime | None = None,
) -> DataFrame:
    cutoff = F.lit(loaded_by.isoformat(sep=" ")).cast("timestamp_ntz") if loaded_by is not None else None
    return fact_ops.build_daily_fact(
        tables.hourly, fact_lookups(tables, cfg), cfg, start, end, promote_ctv=promote_ctv, loaded_by=cutoff
    )


def build_daily_fact(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly delivery of the reported partners summed to local days, with
    dimension names, media, channel and the eleven measures."""
    return daily_fact_for_range(SourceTables(spark, data_dir), cfg, cfg.history_start, cfg.history_end)


def build_daily_fact_ctv_promoted(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily fact with the connected-TV campaign rule on: every row of a
    campaign that delivered any connected-TV row in the extract is CTV/OTT."""
    t = SourceTables(spark, data_dir)
    return daily_fact_for_range(t, cfg, cfg.history_start, cfg.history_end, promote_ctv=True)


def daily_fact_as_of_load(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    loaded_by: dt.datetime = dt.datetime(2025, 3, 31),
) -> DataFrame:
    """The daily fact as it stood at a past load time (UTC), from only the rows
    loaded by then."""
    t = SourceTables(spark, data_dir)
    return daily_fact_for_range(t, cfg, cfg.history_start, cfg.history_end, loaded_by=loaded_by)


def extract_partner_local_days(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    start: dt.date = dt.date(2024, 12, 31),
    end: dt.date = dt.date(2025, 1, 31),
) -> DataFrame:
    """Hourly rows of the reported partners for whole local days, unchanged."""
    return fact_ops.extract_hourly(SourceTables(spark, data_dir).hourly, cfg, start, end)


def enrich_hourly_dimensions(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every hourly row with its six dimension names attached."""
    t = SourceTables(spark, data_dir)
    return fact_ops.enrich_hourly(t.hourly, prepare_lookups(t, cfg))


def classify_media_frame(hourly: DataFrame, tables: SourceTables, cfg: ReportConfig) -> DataFrame:
    pairs = hourly.select("ad_group_id", "campaign_id").distinct()
    lookups = prepare_lookups(tables, cfg)
    return with_media(pairs, lookups, cfg, keep_names=True).select(
        "ad_group_id", "campaign_id", "ad_group_name", "campaign_name", "media"
    )


def classify_media(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Media of every (ad group, campaign) pair seen in delivery, by the ordered
    name and campaign-id rules."""
    t = SourceTables(spark, data_dir)
    return classify_media_frame(t.hourly, t, cfg)


def classify_channel(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reporting channel of every (ad group, campaign, channel code) seen in
    delivery: streaming-video media first, then the decoded code."""
    t = SourceTables(spark, data_dir)
    triples = t.hourly.select("ad_group_id", "campaign_id", "channel_id").distinct()
    lookups = prepare_lookups(t, cfg)
    labelled = with_media(triples, lookups, cfg)
    return labelled.select(
        "ad_group_id",
        "campaign_id",
        "channel_id",
        "media",
        classify.channel_label(F.col("media"), F.col("channel_id"), cfg.channel).alias("channel"),
    )


def campaigns_with_connected_tv(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns of the reported partners with any connected-TV delivery in the
    extract range, with the number of such rows."""
    t = SourceTables(spark, data_dir)
    lookups = prepare_lookups(t, cfg)
    kept = fact_ops.extract_hourly(t.hourly, cfg, cfg.history_start, cfg.history_end)
    ctv = kept.join(lookups.device_names, "device_type_id", "left").where(
        F.col("campaign_id").isNotNull() & classify.is_connected_tv(F.col("device_type_name"), cfg.channel)
    )
    return ctv.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("ctv_rows"))


def rollup_conservation_check(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per measure, the hourly total over kept rows beside the daily-fact total;
    ``equal`` is true on a correct rollup."""
    t = SourceTables(spark, data_dir)
    kept = fact_ops.extract_hourly(t.hourly, cfg, cfg.history_start, cfg.history_end)
    fact = fact_ops.build_daily_fact(t.hourly, fact_lookups(t, cfg), cfg, cfg.history_start, cfg.history_end)
    total = "decimal(38,6)"
    hourly_totals = kept.agg(*[F.sum(h).cast(total).alias(m) for m, h in schemas.FACT_MEASURES])
    fact_totals = fact.agg(*[F.sum(m).cast(total).alias(m) for m, _ in schemas.FACT_MEASURES])

    def long(df: DataFrame, value: str) -> DataFrame:
        cells = [F.struct(F.lit(m).alias("measure"), F.col(m).alias(value)) for m, _ in schemas.FACT_MEASURES]
        return df.select(F.inline(F.array(*cells)))

    both = long(hourly_totals, "hourly_total").join(long(fact_totals, "fact_total"), "measure")
    return both.select(
        "measure",
        "hourly_total",
        "fact_total",
        F.col("hourly_total").eqNullSafe(F.col("fact_total")).alias("equal"),
    )


def export_daily_fact_sorted(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Write the daily fact to a folder in calendar, id and name order and
    return the written rows in that order.

    The global sort range-partitions the rows, so files come out in order and
    each task sorts only its own range.
    """
    target = out_dir or run_folder(spark, "daily_fact_export")
    fact = build_daily_fact(spark, data_dir, cfg)
    fact.orderBy(*schemas.EXPORT_ORDER).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*schemas.DAILY_FACT_COLUMNS).orderBy(*schemas.EXPORT_ORDER)
