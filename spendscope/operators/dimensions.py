"""Dimension lookups prepared once per job.

Media keyword rules depend only on names, so they are evaluated once per
ad-group and campaign row here rather than once per fact row; the fact only
coalesces the precomputed labels. Broadcasting is left to Spark's size-based
planning unless the config asks for an explicit bounded row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.config import ReportConfig
from spendscope.functions import classify
from spendscope.sources.tables import SourceTables


class Lookups:
    """Named dimension lookups, each built on first use:

    partner_names (partner_id, partner_name), advertiser_names (advertiser_id,
    advertiser_name), campaign_labels (campaign_id, campaign_name,
    campaign_name_media), ad_group_labels (ad_group_id, ad_group_name,
    ad_group_media), marketplace_names (marketplace_id, marketplace_name) and
    device_names (device_type_id, device_type_name).
    """

    def __init__(self, builders: dict):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        builders = self.__dict__.get("_builders", {})
        if name not in builders:
            raise AttributeError(name)
        if name not in self._built:
            self._built[name] = builders[name]()
        return self._built[name]


def campaign_labels(campaigns: DataFrame, cfg: ReportConfig) -> DataFrame:
    return campaigns.select(
        "campaign_id",
        "campaign_name",
        classify.media_by_campaign_name_of("campaign_name", cfg.media).alias("campaign_name_media"),
    )


def ad_group_labels(ad_groups: DataFrame, cfg: ReportConfig) -> DataFrame:
    return ad_groups.select(
        "ad_group_id",
        "ad_group_name",
        classify.media_by_ad_group_name_of("ad_group_name", cfg.media).alias("ad_group_media"),
    )


def prepare_lookups(tables: SourceTables, cfg: ReportConfig) -> Lookups:
    """The six lookups, each built when a job first uses it."""
    builders = {
        "partner_names": lambda: tables.partners.select("partner_id", "partner_name"),
        "advertiser_names": lambda: tables.advertisers.select("advertiser_id", "advertiser_name"),
        "campaign_labels": lambda: campaign_labels(tables.campaigns, cfg),
        "ad_group_labels": lambda: ad_group_labels(tables.ad_groups, cfg),
        "marketplace_names": lambda: tables.marketplaces.select("marketplace_id", "marketplace_name"),
        "device_names": lambda: tables.device_types.select("device_type_id", "device_type_name"),
    }
    return Lookups(builders)


def with_media(df: DataFrame, lookups: Lookups, cfg: ReportConfig, keep_names: bool = False) -> DataFrame:
    """Add ``media`` to rows carrying ad_group_id and campaign_id.

    Names are looked up by equal id; an absent or NULL id leaves the name-based
    rules unmatched, and the campaign-id rule uses the row's own campaign_id.
    """
    joined = df.join(lookups.ad_group_labels, "ad_group_id", "left").join(
        lookups.campaign_labels, "campaign_id", "left"
    )
    media = classify.media_label_of("ad_group_media", "campaign_name_media", "campaign_id", cfg.media).alias("media")
    drop = ["ad_group_media", "campaign_name_media"]
    if not keep_names:
        drop += ["ad_group_name", "campaign_name"]
    return joined.select("*", media).drop(*drop)
