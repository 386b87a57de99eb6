-- with: classify_media
-- Kept hourly rows (reported partners, local days 2023-01-01..2025-06-30)
-- summed per local day, ids, names, media, channel code and device type.
SELECT h.d AS local_date, h.partner_id, p.partner_name, h.advertiser_id, a.advertiser_name,
    h.campaign_id, m.campaign_name, h.ad_group_id, m.ad_group_name, m.media, h.channel_id,
    t.device_type_name, CAST(NULL AS VARCHAR) AS market_type,
    CAST(SUM(h.advertiser_cost_local) AS DECIMAL(24,6)) AS advertiser_cost_local,
    CAST(SUM(h.advertiser_cost_usd) AS DECIMAL(24,6)) AS advertiser_cost_usd,
    CAST(SUM(h.partner_cost_local) AS DECIMAL(24,6)) AS partner_cost_local,
    CAST(SUM(h.partner_cost_usd) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(SUM(h.media_cost_local) AS DECIMAL(24,6)) AS media_cost_local,
    CAST(SUM(h.media_cost_usd) AS DECIMAL(24,6)) AS media_cost_usd,
    CAST(SUM(h.data_cost_local) AS DECIMAL(24,6)) AS data_cost_local,
    CAST(SUM(h.data_cost_usd) AS DECIMAL(24,6)) AS data_cost_usd,
    CAST(SUM(h.impression_count) AS BIGINT) AS impression_count,
    CAST(SUM(h.click_count) AS BIGINT) AS click_count,
    CAST(SUM(h.custom_cpa_count) AS BIGINT) AS custom_cpa_conversion
FROM (
    SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d
    FROM delivery_hourly
    WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk')
) h
LEFT JOIN partners p ON h.partner_id = p.partner_id
LEFT JOIN advertisers a ON h.advertiser_id = a.advertiser_id
LEFT JOIN device_types t ON h.device_type_id = t.device_type_id
LEFT JOIN classify_media m
  ON h.ad_group_id IS NOT DISTINCT FROM m.ad_group_id AND h.campaign_id IS NOT DISTINCT FROM m.campaign_id
WHERE h.d BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
GROUP BY h.d, h.partner_id, p.partner_name, h.advertiser_id, a.advertiser_name, h.campaign_id, m.campaign_name,
    h.ad_group_id, m.ad_group_name, m.media, h.channel_id, t.device_type_name
