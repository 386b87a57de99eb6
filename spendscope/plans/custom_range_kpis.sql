-- with: scoped
-- KPIs for local days 2024-10-01..2025-03-31 with whole-month budget across the year boundary.
WITH v AS (
    SELECT
        CAST(COALESCE((SELECT SUM(partner_cost_local) FROM scoped WHERE d BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'), 0) AS DECIMAL(24,6)) AS current_local,
        CAST(COALESCE((SELECT SUM(partner_cost_usd) FROM scoped WHERE d BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'), 0) AS DECIMAL(24,6)) AS current_usd,
        CAST(COALESCE((SELECT SUM(partner_cost_local) FROM scoped WHERE d BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'), 0) AS DECIMAL(24,6)) AS previous_local,
        CAST(COALESCE((SELECT SUM(partner_cost_usd) FROM scoped WHERE d BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'), 0) AS DECIMAL(24,6)) AS previous_usd,
        CAST(COALESCE((SELECT SUM(partner_cost_usd) FROM budget_lines
            WHERE month BETWEEN 1 AND 12 AND year * 12 + month BETWEEN 2024 * 12 + 10 AND 2025 * 12 + 3), 0) AS DECIMAL(24,6)) AS budget_usd
)
SELECT DATE '2024-10-01' AS start_date, DATE '2025-03-31' AS end_date,
    current_local, current_usd, previous_local, previous_usd, budget_usd,
    CASE WHEN previous_local > 0 THEN CAST(current_local AS DOUBLE) / CAST(previous_local AS DOUBLE) - 1 END AS yoy_local,
    CASE WHEN previous_usd > 0 THEN CAST(current_usd AS DOUBLE) / CAST(previous_usd AS DOUBLE) - 1 END AS yoy_usd,
    CASE WHEN budget_usd > 0 THEN CAST(current_usd AS DOUBLE) / CAST(budget_usd AS DOUBLE) END AS achievement
FROM v
