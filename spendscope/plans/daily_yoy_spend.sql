-- with: scoped
-- Daily USD spend beside the same calendar date a year earlier.
WITH daily AS (
    SELECT d, CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS usd FROM scoped GROUP BY d
), cur AS (
    SELECT d AS local_date, usd, CAST(d - INTERVAL 1 YEAR AS DATE) AS prior_date
    FROM daily WHERE d BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
)
SELECT c.local_date, c.usd, c.prior_date, CAST(COALESCE(p.usd, 0) AS DECIMAL(24,6)) AS prior_usd,
    CASE WHEN COALESCE(p.usd, 0) > 0 THEN CAST(c.usd AS DOUBLE) / CAST(p.usd AS DOUBLE) - 1 END AS yoy
FROM cur c LEFT JOIN daily p ON p.d = c.prior_date
