"""Declared schemas of the source tables and of the stored daily fact."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(24, 6)

# Cost columns of the hourly source and the daily fact, in stored order.
COST_COLUMNS = (
    "advertiser_cost_local",
    "advertiser_cost_usd",
    "partner_cost_local",
    "partner_cost_usd",
    "media_cost_local",
    "media_cost_usd",
    "data_cost_local",
    "data_cost_usd",
)
HOURLY_COUNT_COLUMNS = ("impression_count", "click_count", "custom_cpa_count")
FACT_COUNT_COLUMNS = ("impression_count", "click_count", "custom_cpa_conversion")

# (daily fact measure, hourly column it sums)
FACT_MEASURES = tuple((c, c) for c in COST_COLUMNS) + (
    ("impression_count", "impression_count"),
    ("click_count", "click_count"),
    ("custom_cpa_conversion", "custom_cpa_count"),
)

HOURLY = T.StructType(
    [
        T.StructField("report_hour_utc", T.TimestampNTZType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("ad_group_id", T.StringType()),
        T.StructField("marketplace_id", T.LongType()),
        T.StructField("deal_id", T.StringType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("device_type_id", T.LongType()),
    ]
    + [T.StructField(c, MONEY) for c in COST_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in HOURLY_COUNT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

PARTNERS = T.StructType(
    [T.StructField("partner_id", T.StringType()), T.StructField("partner_name", T.StringType())]
)
ADVERTISERS = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("advertiser_name", T.StringType()),
        T.StructField("partner_id", T.StringType()),
    ]
)
CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
    ]
)
AD_GROUPS = T.StructType(
    [
        T.StructField("ad_group_id", T.StringType()),
        T.StructField("ad_group_name", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
    ]
)
MARKETPLACES = T.StructType(
    [T.StructField("marketplace_id", T.LongType()), T.StructField("marketplace_name", T.StringType())]
)
DEVICE_TYPES = T.StructType(
    [T.StructField("device_type_id", T.LongType()), T.StructField("device_type_name", T.StringType())]
)
BUDGET = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("partner_cost_usd", MONEY),
        T.StructField("partner_cost_local", MONEY),
    ]
)
CAMPAIGN_BUDGETS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("partner_cost_usd", MONEY),
        T.StructField("partner_cost_local", MONEY),
    ]
)
REFRESH_STAMPS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("recent_qtd_start", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "delivery_hourly": HOURLY,
    "partners": PARTNERS,
    "advertisers": ADVERTISERS,
    "campaigns": CAMPAIGNS,
    "ad_groups": AD_GROUPS,
    "marketplaces": MARKETPLACES,
    "device_types": DEVICE_TYPES,
    "budget_lines": BUDGET,
    "campaign_budgets": CAMPAIGN_BUDGETS,
    "refresh_stamps": REFRESH_STAMPS,
}

# The six dimensions: table name -> (dimension label, id column, name column).
DIMENSIONS = {
    "partners": ("partner", "partner_id", "partner_name"),
    "advertisers": ("advertiser", "advertiser_id", "advertiser_name"),
    "campaigns": ("campaign", "campaign_id", "campaign_name"),
    "ad_groups": ("ad_group", "ad_group_id", "ad_group_name"),
    "marketplaces": ("marketplace", "marketplace_id", "marketplace_name"),
    "device_types": ("device_type", "device_type_id", "device_type_name"),
}

DAILY_FACT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("advertiser_name", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("ad_group_id", T.StringType()),
        T.StructField("ad_group_name", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("device_type_name", T.StringType()),
        T.StructField("market_type", T.StringType()),
    ]
    + [T.StructField(c, MONEY) for c in COST_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in FACT_COUNT_COLUMNS]
)
DAILY_FACT_COLUMNS = tuple(f.name for f in DAILY_FACT.fields)

# Row order of an exported daily fact: calendar parts, then ids and names.
EXPORT_ORDER = DAILY_FACT_COLUMNS[:12]
