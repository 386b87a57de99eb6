-- Daily cost and delivery per partner over all rows.
SELECT h.partner_id, h.d AS local_date, p.partner_name, COUNT(*) AS rows,
    CAST(SUM(h.advertiser_cost_usd) AS DECIMAL(24,6)) AS advertiser_cost_usd,
    CAST(SUM(h.partner_cost_usd) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(SUM(h.partner_cost_local) AS DECIMAL(24,6)) AS partner_cost_local,
    CAST(SUM(h.media_cost_usd) AS DECIMAL(24,6)) AS media_cost_usd,
    CAST(SUM(h.data_cost_usd) AS DECIMAL(24,6)) AS data_cost_usd,
    CAST(SUM(h.impression_count) AS BIGINT) AS impression_count,
    CAST(SUM(h.click_count) AS BIGINT) AS click_count
FROM (SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d FROM delivery_hourly) h
LEFT JOIN partners p ON h.partner_id = p.partner_id
GROUP BY h.partner_id, h.d, p.partner_name
