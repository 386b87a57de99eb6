-- Budget per month, repeated lines added up.
SELECT year, month,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS partner_cost_local
FROM budget_lines GROUP BY year, month
