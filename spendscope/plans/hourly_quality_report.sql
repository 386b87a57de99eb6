-- Rows and partner spend carrying each known defect of the hourly source.
WITH h AS (
    SELECT d.*,
        g.ad_group_id IS NOT NULL AS known_group, t.device_type_id IS NOT NULL AS known_device,
        ROW_NUMBER() OVER (PARTITION BY d.report_hour_utc, d.partner_id, d.advertiser_id, d.campaign_id, d.ad_group_id,
            d.marketplace_id, d.deal_id, d.channel_id, d.device_type_id, d.advertiser_cost_local, d.advertiser_cost_usd,
            d.partner_cost_local, d.partner_cost_usd, d.media_cost_local, d.media_cost_usd, d.data_cost_local,
            d.data_cost_usd, d.impression_count, d.click_count, d.custom_cpa_count, d.loaded_at) AS copy_no
    FROM delivery_hourly d
    LEFT JOIN ad_groups g ON d.ad_group_id = g.ad_group_id
    LEFT JOIN device_types t ON d.device_type_id = t.device_type_id
), checks AS (
    SELECT 'null_campaign' AS check_name, campaign_id IS NULL AS hit, partner_cost_usd FROM h
    UNION ALL SELECT 'null_ad_group', ad_group_id IS NULL, partner_cost_usd FROM h
    UNION ALL SELECT 'unknown_ad_group', ad_group_id IS NOT NULL AND NOT known_group, partner_cost_usd FROM h
    UNION ALL SELECT 'unknown_device', NOT known_device, partner_cost_usd FROM h
    UNION ALL SELECT 'unknown_channel', channel_id IS NULL OR channel_id NOT BETWEEN 0 AND 7, partner_cost_usd FROM h
    UNION ALL SELECT 'negative_cost', COALESCE(partner_cost_usd < 0, FALSE), partner_cost_usd FROM h
    UNION ALL SELECT 'all_costs_null', advertiser_cost_local IS NULL AND advertiser_cost_usd IS NULL
        AND partner_cost_local IS NULL AND partner_cost_usd IS NULL AND media_cost_local IS NULL
        AND media_cost_usd IS NULL AND data_cost_local IS NULL AND data_cost_usd IS NULL, partner_cost_usd FROM h
    UNION ALL SELECT 'null_impressions', impression_count IS NULL, partner_cost_usd FROM h
    UNION ALL SELECT 'extra_copy', copy_no > 1, partner_cost_usd FROM h
    UNION ALL SELECT 'late_1d', COALESCE(loaded_at > report_hour_utc + INTERVAL 24 HOUR, FALSE), partner_cost_usd FROM h
)
SELECT check_name, CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS rows,
    CAST(COALESCE(SUM(partner_cost_usd) FILTER (WHERE hit), 0) AS DECIMAL(24,6)) AS partner_cost_usd
FROM checks GROUP BY check_name
