"""Approximate aggregates: sketch-based distinct counts and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
(``percentile_approx``) merge partial sketches map-side, so memory per group
stays fixed however many rows a hot key carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.plans.common import scoped_rows, with_local_date
from spendscope.plans.fact import build_daily_fact
from spendscope.sources.tables import SourceTables

# Relative standard deviation of the distinct-count sketches: 1% keeps
# estimates well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (1 / accuracy is the relative rank error).
QUANTILE_ACCURACY = 10_000


def approx_distinct_ad_groups_daily(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct ad groups delivering per local day, reported partners."""
    rows = scoped_rows(SourceTables(spark, data_dir).hourly, cfg)
    return rows.groupBy("local_date").agg(
        F.approx_count_distinct("ad_group_id", DISTINCT_RSD).cast("double").alias("distinct_ad_groups")
    )


def approx_distinct_campaigns_per_media_month(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimated distinct campaigns per media label and local month of the daily fact."""
    fact = build_daily_fact(spark, data_dir, cfg)
    return fact.groupBy("year", "month", "media").agg(
        F.approx_count_distinct("campaign_id", DISTINCT_RSD).cast("double").alias("distinct_campaigns")
    )


def approx_daily_spend_quantiles(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of each campaign's daily partner
    spend over all partners."""
    t = SourceTables(spark, data_dir)
    daily = (
        with_local_date(t.hourly.where(F.col("campaign_id").isNotNull()), cfg)
        .groupBy("campaign_id", "local_date")
        .agg(F.coalesce(F.sum("partner_cost_usd"), F.lit(0)).cast("double").alias("usd"))
    )
    q = F.percentile_approx("usd", [0.5, 0.9], QUANTILE_ACCURACY)
    per = daily.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return per.select("campaign_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_ad_groups_by_impressions(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, top: int = 20
) -> DataFrame:
    """The ``top`` ad groups by impressions over all delivery.

    Totals are exact: one aggregation with map-side combining yields one row
    per ad group, and only the top rows survive the bounded top-k sort.
    """
    hourly = SourceTables(spark, data_dir).hourly.where(F.col("ad_group_id").isNotNull())
    totals = hourly.groupBy("ad_group_id").agg(F.sum("impression_count").alias("impressions"))
    return (
        totals.orderBy(F.col("impressions").desc_nulls_last(), F.col("ad_group_id"))
        .limit(top)
        .select("ad_group_id", F.col("impressions").cast("double").alias("impressions"))
    )
