"""Hourly delivery to the daily fact.

Plan shape (one shuffle for the rollup):

1. Filter partners and the local-day range on the raw columns, so both
   predicates reach the Parquet scan.
2. Attach the device-type name (a broadcast lookup) and the market type,
   because both are grouping keys that are not functions of the ids alone.
3. Sum the eleven measures per local day, the four ids, channel code,
   device-type name and market type. Partial sums are combined map-side.
4. Join the remaining names to the (much smaller) daily rows and derive media
   and channel from them; media depends only on the ad-group and campaign
   ids already in the key, so the grain does not change.

The channel code is a grouping key but is replaced by a many-to-one label,
so two output rows may agree in every visible column. Both are kept: the
fact must never be de-duplicated.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import ReportConfig
from spendscope.functions import classify, dates
from spendscope.operators.dimensions import Lookups, with_media

FACT_KEYS = (
    "local_date",
    "partner_id",
    "advertiser_id",
    "campaign_id",
    "ad_group_id",
    "channel_id",
    "device_type_name",
    "market_type",
)


# Column trees are rebuilt on every call otherwise; jobs that build the fact
# many times in one process (daily refreshes, chunked backfills) reuse them.


@lru_cache(maxsize=256)
def _extract_predicate(partners: tuple[str, ...], start: dt.date, end: dt.date, zone: str) -> Column:
    return F.col("partner_id").isin(list(partners)) & dates.local_days_predicate("report_hour_utc", start, end, zone)


def extract_hourly(
    hourly: DataFrame,
    cfg: ReportConfig,
    start: dt.date,
    end: dt.date,
    loaded_by: Column | None = None,
) -> DataFrame:
    """Hourly rows of the reported partners on local days ``start``..``end``,
    optionally only those loaded at or before ``loaded_by``."""
    kept = hourly.where(_extract_predicate(tuple(cfg.partners), start, end, cfg.local_zone))
    if loaded_by is not None:
        kept = kept.where(F.col("loaded_at") <= loaded_by)
    return kept


@lru_cache(maxsize=1)
def measure_sums() -> list[Column]:
    """Sums of the eleven measures; an all-NULL group sums to NULL."""
    out = []
    for fact_col, hourly_col in schemas.FACT_MEASURES:
        target = schemas.MONEY if hourly_col in schemas.COST_COLUMNS else "bigint"
        out.append(F.sum(hourly_col).cast(target).alias(fact_col))
    return out


def market_type_column(cfg: ReportConfig, deal_id: str = "deal_id") -> Column:
    """The market type by the configured rule; a named SQL function that doesn't
    exist fails the job."""
    if cfg.market_type is None:
        return F.lit(None).cast("string")
    columns = F.col("marketplace_name"), F.col(deal_id)
    typed = F.call_function(cfg.market_type, *columns) if isinstance(cfg.market_type, str) else cfg.market_type(*columns)
    return typed.cast("string")


@lru_cache(maxsize=16)
def _rollup_projection(cfg: ReportConfig) -> list[Column]:
    return [
        dates.local_date("report_hour_utc", cfg.local_zone).alias("local_date"),
        *[F.col(c) for c in ("partner_id", "advertiser_id", "campaign_id", "ad_group_id", "channel_id", "device_type_name")],
        market_type_column(cfg).alias("market_type"),
        *[F.col(hourly_col) for _, hourly_col in schemas.FACT_MEASURES],
    ]


def daily_rollup(kept: DataFrame, lookups: Lookups, cfg: ReportConfig) -> DataFrame:
    """Kept hourly rows summed to the daily grain, before names are attached."""
    rows = kept.join(lookups.device_names, "device_type_id", "left")
    if cfg.market_type is not None:
        rows = rows.join(lookups.marketplace_names, "marketplace_id", "left")
    return rows.select(*_rollup_projection(cfg)).groupBy(*FACT_KEYS).agg(*measure_sums())


def connected_tv_campaigns(daily: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct campaign ids with any connected-TV delivery among ``daily``'s rows."""
    return (
        daily.where(F.col("campaign_id").isNotNull() & classify.is_connected_tv(F.col("device_type_name"), cfg.channel))
        .select("campaign_id")
        .distinct()
        .withColumn("connected_tv_campaign", F.lit(True))
    )


def label_daily(daily: DataFrame, lookups: Lookups, cfg: ReportConfig, promote_ctv: bool = False) -> DataFrame:
    """Attach names, media and channel to daily rows and project the fact schema."""
    named = daily.join(lookups.partner_names, "partner_id", "left").join(
        lookups.advertiser_names, "advertiser_id", "left"
    )
    named = with_media(named, lookups, cfg, keep_names=True)
    promoted = None
    if promote_ctv:
        ctv = connected_tv_campaigns(daily, cfg)
        named = named.join(ctv, "campaign_id", "left")
        promoted = "connected_tv_campaign"
    return named.select(*_fact_projection(cfg.channel, promoted))


@lru_cache(maxsize=16)
def _fact_projection(channel_rules, promoted: str | None) -> list[Column]:
    channel = classify.channel_label_of("media", "channel_id", channel_rules, promoted)
    names = (
        "partner_id",
        "partner_name",
        "advertiser_id",
        "advertiser_name",
        "campaign_id",
        "campaign_name",
        "ad_group_id",
        "ad_group_name",
        "media",
    )
    return [
        *dates.calendar_parts("local_date"),
        F.col("local_date"),
        *[F.col(c) for c in names],
        channel.alias("channel"),
        F.col("device_type_name"),
        F.col("market_type"),
        *[F.col(c) for c, _ in schemas.FACT_MEASURES],
    ]


def build_daily_fact(
    hourly: DataFrame,
    lookups: Lookups,
    cfg: ReportConfig,
    start: dt.date,
    end: dt.date,
    promote_ctv: bool = False,
    loaded_by: Column | None = None,
) -> DataFrame:
    """The 27-column daily fact for local days ``start``..``end``."""
    kept = extract_hourly(hourly, cfg, start, end, loaded_by)
    return label_daily(daily_rollup(kept, lookups, cfg), lookups, cfg, promote_ctv)


def enrich_hourly(hourly: DataFrame, lookups: Lookups) -> DataFrame:
    """Every hourly row with its six dimension names; rows are neither dropped
    nor multiplied because dimension ids are unique."""
    campaign_names = lookups.campaign_labels.select("campaign_id", "campaign_name")
    ad_group_names = lookups.ad_group_labels.select("ad_group_id", "ad_group_name")
    out = hourly
    for lookup, key in (
        (lookups.partner_names, "partner_id"),
        (lookups.advertiser_names, "advertiser_id"),
        (campaign_names, "campaign_id"),
        (ad_group_names, "ad_group_id"),
        (lookups.marketplace_names, "marketplace_id"),
        (lookups.device_names, "device_type_id"),
    ):
        renamed = lookup.withColumnRenamed(key, f"lookup_{key}")
        out = out.join(renamed, out[key] == renamed[f"lookup_{key}"], "left").drop(f"lookup_{key}")
    return out.select(
        *hourly.columns,
        "partner_name",
        "advertiser_name",
        "campaign_name",
        "ad_group_name",
        "marketplace_name",
        "device_type_name",
    )
