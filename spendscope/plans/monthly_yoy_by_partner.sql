-- with: scoped
-- Monthly USD spend per reported partner beside the same month a year earlier.
WITH m AS (
    SELECT partner_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM scoped GROUP BY 1, 2, 3
)
SELECT m.partner_id, m.year, m.month, m.partner_cost_usd, p.partner_cost_usd AS prior_year_usd,
    CASE WHEN p.partner_cost_usd > 0 THEN CAST(m.partner_cost_usd AS DOUBLE) / CAST(p.partner_cost_usd AS DOUBLE) - 1 END AS yoy
FROM m LEFT JOIN m p ON p.partner_id = m.partner_id AND p.year = m.year - 1 AND p.month = m.month
