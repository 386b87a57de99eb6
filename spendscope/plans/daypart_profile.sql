-- with: scoped
-- Spend by local weekday (Monday 1) and hour, with share of the total.
WITH s AS (
    SELECT CAST(isodow(d) AS INT) AS weekday, CAST(hour(lt) AS INT) AS hour, COUNT(*) AS rows,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
        CAST(COALESCE(SUM(impression_count), 0) AS BIGINT) AS impression_count
    FROM scoped GROUP BY 1, 2
)
SELECT *, CAST(partner_cost_usd AS DOUBLE) / CAST(NULLIF(SUM(partner_cost_usd) OVER (), 0) AS DOUBLE) AS share FROM s
