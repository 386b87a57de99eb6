-- Hourly rows of the reported partners on local days 2024-12-31..2025-01-31 (UTC+9).
SELECT * FROM delivery_hourly
WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk')
  AND report_hour_utc >= TIMESTAMP '2024-12-30 15:00:00'
  AND report_hour_utc < TIMESTAMP '2025-01-31 15:00:00'
