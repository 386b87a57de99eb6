-- Reported partners' hourly rows with local date and time (UTC+9).
SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d, report_hour_utc + INTERVAL 9 HOUR AS lt
FROM delivery_hourly
WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk')
