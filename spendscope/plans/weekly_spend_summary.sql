-- with: scoped
-- Weekly spend, weeks starting on Monday in local time.
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, COUNT(*) AS rows,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS partner_cost_local,
    CAST(COALESCE(SUM(impression_count), 0) AS BIGINT) AS impression_count,
    CAST(COALESCE(SUM(click_count), 0) AS BIGINT) AS click_count
FROM scoped GROUP BY 1
