-- with: build_daily_fact, build_daily_fact_ctv_promoted
-- Monthly CTV/OTT spend with the connected-TV campaign rule off and on.
WITH off AS (
    SELECT year, month, CAST(COALESCE(SUM(CASE WHEN channel = 'CTV/OTT' THEN partner_cost_usd END), 0) AS DECIMAL(24,6)) AS v
    FROM build_daily_fact GROUP BY 1, 2
), "on" AS (
    SELECT year, month, CAST(COALESCE(SUM(CASE WHEN channel = 'CTV/OTT' THEN partner_cost_usd END), 0) AS DECIMAL(24,6)) AS v
    FROM build_daily_fact_ctv_promoted GROUP BY 1, 2
)
SELECT o.year, o.month, o.v AS ctv_usd_off, n.v AS ctv_usd_on, CAST(n.v - o.v AS DECIMAL(24,6)) AS moved_usd
FROM off o JOIN "on" n ON o.year = n.year AND o.month = n.month
