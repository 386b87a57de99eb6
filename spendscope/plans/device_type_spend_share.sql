-- with: scoped
-- Monthly spend by device type and its share of the month.
WITH m AS (
    SELECT CAST(year(s.d) AS INT) AS year, CAST(month(s.d) AS INT) AS month, t.device_type_name,
        CAST(COALESCE(SUM(s.partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM scoped s LEFT JOIN device_types t ON s.device_type_id = t.device_type_id
    GROUP BY 1, 2, 3
)
SELECT *, CAST(partner_cost_usd AS DOUBLE)
    / CAST(NULLIF(SUM(partner_cost_usd) OVER (PARTITION BY year, month), 0) AS DOUBLE) AS share
FROM m
