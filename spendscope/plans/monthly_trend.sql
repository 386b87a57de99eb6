-- with: scoped
-- The 13 latest months with delivery, actual against budget per currency.
WITH actual AS (
    SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS usd,
        CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS jpy
    FROM scoped GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 13
), budget AS (
    SELECT year, month, CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS usd,
        CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS jpy
    FROM budget_lines GROUP BY year, month
), long AS (
    SELECT a.year, a.month, 'USD' AS currency, a.usd AS actual, b.usd AS budget
    FROM actual a LEFT JOIN budget b ON a.year = b.year AND a.month = b.month
    UNION ALL
    SELECT a.year, a.month, 'JPY', a.jpy, b.jpy
    FROM actual a LEFT JOIN budget b ON a.year = b.year AND a.month = b.month
)
SELECT year, month, make_date(year, month, 1) AS ym, currency, actual, budget,
    CAST(actual AS DOUBLE) / CAST(NULLIF(budget, 0) AS DOUBLE) AS achievement,
    CASE
        WHEN budget IS NULL THEN 'no_budget'
        WHEN budget = 0 THEN CASE WHEN actual > 0 THEN 'met' WHEN actual < 0 THEN 'behind' ELSE 'no_budget' END
        WHEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) >= 1.0 THEN 'met'
        WHEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) >= 0.8 THEN 'near'
        ELSE 'behind'
    END AS band
FROM long
