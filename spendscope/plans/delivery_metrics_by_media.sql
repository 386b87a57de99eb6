-- with: build_daily_fact
-- Monthly CTR, CPM, CPC and CPA per media.
WITH m AS (
    SELECT year, month, media,
        CAST(COALESCE(SUM(impression_count), 0) AS BIGINT) AS impressions,
        CAST(COALESCE(SUM(click_count), 0) AS BIGINT) AS clicks,
        CAST(COALESCE(SUM(custom_cpa_conversion), 0) AS BIGINT) AS conversions,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM build_daily_fact GROUP BY 1, 2, 3
)
SELECT *,
    CAST(clicks AS DOUBLE) / CAST(NULLIF(impressions, 0) AS DOUBLE) AS ctr,
    CAST(partner_cost_usd * 1000 AS DOUBLE) / CAST(NULLIF(impressions, 0) AS DOUBLE) AS cpm,
    CAST(partner_cost_usd AS DOUBLE) / CAST(NULLIF(clicks, 0) AS DOUBLE) AS cpc,
    CAST(partner_cost_usd AS DOUBLE) / CAST(NULLIF(conversions, 0) AS DOUBLE) AS cpa
FROM m
