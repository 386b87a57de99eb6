-- Monthly and running spend of each campaign against its own budget lines.
WITH spend AS (
    SELECT campaign_id, CAST(year(report_hour_utc + INTERVAL 9 HOUR) AS INT) AS year,
        CAST(month(report_hour_utc + INTERVAL 9 HOUR) AS INT) AS month, SUM(partner_cost_usd) AS usd
    FROM delivery_hourly WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
), budget AS (
    SELECT campaign_id, year, month, SUM(COALESCE(partner_cost_usd, 0)) AS usd
    FROM campaign_budgets WHERE campaign_id IS NOT NULL AND year * 100 + month <= 202506 GROUP BY 1, 2, 3
), months AS (
    SELECT campaign_id, year, month, CAST(COALESCE(s.usd, 0) AS DECIMAL(24,6)) AS spend_usd,
        CAST(b.usd AS DECIMAL(24,6)) AS budget_usd
    FROM spend s FULL JOIN budget b USING (campaign_id, year, month)
), running AS (
    SELECT *, CAST(SUM(spend_usd) OVER so_far AS DECIMAL(24,6)) AS spend_to_date_usd,
        CAST(COALESCE(SUM(budget_usd) OVER so_far, 0) AS DECIMAL(24,6)) AS budget_to_date_usd
    FROM months WINDOW so_far AS (PARTITION BY campaign_id ORDER BY year, month)
), paced AS (
    SELECT *, CASE WHEN budget_to_date_usd > 0
        THEN CAST(spend_to_date_usd AS DOUBLE) / CAST(budget_to_date_usd AS DOUBLE) END AS pacing
    FROM running
)
SELECT campaign_id, year, month, campaign_name, spend_usd, budget_usd, spend_to_date_usd, budget_to_date_usd, pacing,
    CASE WHEN pacing IS NULL THEN 'no_budget' WHEN pacing >= 1.0 THEN 'met' WHEN pacing >= 0.8 THEN 'near'
        ELSE 'behind' END AS band
FROM paced LEFT JOIN campaigns USING (campaign_id)
