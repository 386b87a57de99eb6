-- Quarterly spend per partner over all rows, with growth over the previous calendar quarter.
WITH q AS (
    SELECT partner_id, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
        CAST(COALESCE(SUM(partner_cost_local), 0) AS DECIMAL(24,6)) AS partner_cost_local,
        CAST(COALESCE(SUM(impression_count), 0) AS BIGINT) AS impression_count,
        CAST(COALESCE(SUM(click_count), 0) AS BIGINT) AS click_count
    FROM (SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d FROM delivery_hourly) h
    GROUP BY 1, 2, 3
)
SELECT q.partner_id, q.year, q.quarter, p.partner_name, q.partner_cost_usd, q.partner_cost_local,
    q.impression_count, q.click_count, prev.partner_cost_usd AS prev_quarter_usd,
    CASE WHEN prev.partner_cost_usd > 0 THEN CAST(q.partner_cost_usd AS DOUBLE) / CAST(prev.partner_cost_usd AS DOUBLE) - 1 END AS qoq
FROM q
LEFT JOIN q prev ON prev.partner_id = q.partner_id AND prev.year * 4 + prev.quarter = q.year * 4 + q.quarter - 1
LEFT JOIN partners p ON q.partner_id = p.partner_id
