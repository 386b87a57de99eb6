-- Campaigns with delivery before 2025-04-01 and none in 2025-04-01..2025-06-30.
WITH a AS (
    SELECT campaign_id, MAX(d) AS last_date,
        MAX(CASE WHEN d < DATE '2025-04-01' THEN 1 ELSE 0 END) AS before,
        MAX(CASE WHEN d BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN 1 ELSE 0 END) AS inside
    FROM (SELECT campaign_id, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d FROM delivery_hourly) h
    GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name, c.advertiser_id, a.last_date
FROM campaigns c JOIN a ON c.campaign_id = a.campaign_id
WHERE a.before = 1 AND a.inside = 0
