-- with: scoped
-- Month-end spend projected from the 2025-05-01..2025-05-15 run rate, against the May budget.
WITH mtd AS (
    SELECT CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS usd,
        CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS jpy
    FROM scoped WHERE d BETWEEN DATE '2025-05-01' AND DATE '2025-05-15'
), b AS (
    SELECT CAST(SUM(partner_cost_usd) AS DECIMAL(24,6)) AS usd, CAST(SUM(partner_cost_local) AS DECIMAL(24,6)) AS jpy
    FROM budget_lines WHERE year = 2025 AND month = 5
), long AS (
    SELECT 'USD' AS currency, mtd.usd AS mtd, b.usd AS budget FROM mtd, b
    UNION ALL SELECT 'JPY', mtd.jpy, b.jpy FROM mtd, b
)
SELECT currency, mtd, 15 AS days_elapsed, 31 AS days_in_month,
    CAST(mtd AS DOUBLE) / 15.0 * 31.0 AS projected, budget,
    CASE WHEN budget <> 0 THEN CAST(mtd AS DOUBLE) / 15.0 * 31.0 / CAST(budget AS DOUBLE) END AS projected_achievement
FROM long
