-- Per local delivery day: rows, rows loaded over a day late, their spend, longest delay.
SELECT CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS local_date, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE loaded_at > report_hour_utc + INTERVAL 24 HOUR) AS late_rows,
    CAST(COALESCE(SUM(partner_cost_usd) FILTER (WHERE loaded_at > report_hour_utc + INTERVAL 24 HOUR), 0) AS DECIMAL(24,6)) AS late_partner_cost_usd,
    MAX(CAST(epoch_us(loaded_at) - epoch_us(report_hour_utc) AS DOUBLE) / 3600000000.0) AS max_delay_hours
FROM delivery_hourly GROUP BY 1
