-- Advertisers by first month of delivery, followed month by month to June 2025.
WITH delivery AS (
    SELECT advertiser_id, partner_cost_usd, CAST(date_trunc('month', report_hour_utc + INTERVAL 9 HOUR) AS DATE) AS month
    FROM delivery_hourly WHERE report_hour_utc + INTERVAL 9 HOUR < TIMESTAMP '2025-07-01'
), started AS (
    SELECT advertiser_id, MIN(month) AS cohort_month FROM delivery GROUP BY 1
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_advertisers FROM started GROUP BY 1
), steps AS (
    SELECT cohort_month, cohort_advertisers,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01'))) AS months_since
    FROM sizes
)
SELECT s.cohort_month, CAST(months_since AS INT) AS months_since, cohort_advertisers,
    COUNT(DISTINCT d.advertiser_id) AS active_advertisers,
    CAST(COALESCE(SUM(d.partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
    COUNT(DISTINCT d.advertiser_id) / cohort_advertisers AS retention
FROM steps s LEFT JOIN (SELECT * FROM started JOIN delivery USING (advertiser_id)) d
    ON d.cohort_month = s.cohort_month AND d.month = s.cohort_month + to_months(CAST(months_since AS INT))
GROUP BY s.cohort_month, s.months_since, cohort_advertisers
