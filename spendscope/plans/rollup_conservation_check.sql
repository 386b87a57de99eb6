-- with: classify_media, fact_groups
-- Hourly totals of the kept rows beside the daily-fact totals, per measure.
WITH kept AS (
    SELECT * FROM delivery_hourly
    WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk')
      AND CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
), h AS (
    SELECT 'advertiser_cost_local' AS measure, CAST(SUM(advertiser_cost_local) AS DECIMAL(38,6)) AS v FROM kept
    UNION ALL SELECT 'advertiser_cost_usd', CAST(SUM(advertiser_cost_usd) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'partner_cost_local', CAST(SUM(partner_cost_local) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'partner_cost_usd', CAST(SUM(partner_cost_usd) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'media_cost_local', CAST(SUM(media_cost_local) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'media_cost_usd', CAST(SUM(media_cost_usd) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'data_cost_local', CAST(SUM(data_cost_local) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'data_cost_usd', CAST(SUM(data_cost_usd) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'impression_count', CAST(SUM(impression_count) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'click_count', CAST(SUM(click_count) AS DECIMAL(38,6)) FROM kept
    UNION ALL SELECT 'custom_cpa_conversion', CAST(SUM(custom_cpa_count) AS DECIMAL(38,6)) FROM kept
), f AS (
    SELECT 'advertiser_cost_local' AS measure, CAST(SUM(advertiser_cost_local) AS DECIMAL(38,6)) AS v FROM fact_groups
    UNION ALL SELECT 'advertiser_cost_usd', CAST(SUM(advertiser_cost_usd) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'partner_cost_local', CAST(SUM(partner_cost_local) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'partner_cost_usd', CAST(SUM(partner_cost_usd) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'media_cost_local', CAST(SUM(media_cost_local) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'media_cost_usd', CAST(SUM(media_cost_usd) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'data_cost_local', CAST(SUM(data_cost_local) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'data_cost_usd', CAST(SUM(data_cost_usd) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'impression_count', CAST(SUM(impression_count) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'click_count', CAST(SUM(click_count) AS DECIMAL(38,6)) FROM fact_groups
    UNION ALL SELECT 'custom_cpa_conversion', CAST(SUM(custom_cpa_conversion) AS DECIMAL(38,6)) FROM fact_groups
)
SELECT h.measure, h.v AS hourly_total, f.v AS fact_total, h.v IS NOT DISTINCT FROM f.v AS equal
FROM h JOIN f ON h.measure = f.measure
