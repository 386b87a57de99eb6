-- First and last local day, active days, spend and impressions per campaign.
SELECT h.campaign_id, c.campaign_name, MIN(h.d) AS first_date, MAX(h.d) AS last_date,
    COUNT(DISTINCT h.d) AS active_days,
    CAST(SUM(h.partner_cost_usd) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(SUM(h.impression_count) AS BIGINT) AS impression_count
FROM (SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d FROM delivery_hourly WHERE campaign_id IS NOT NULL) h
LEFT JOIN campaigns c ON h.campaign_id = c.campaign_id
GROUP BY h.campaign_id, c.campaign_name
