-- with: scoped
-- Partner spend per local month.
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS partner_cost_local
FROM scoped GROUP BY 1, 2
