-- Every hour of the range that a reported partner has no row for, joined into stretches.
WITH hours AS (
    SELECT partner_id, hour
    FROM (VALUES ('pdjrizlyl'), ('mzsbmgc6g'), ('tscmlm7nk')) p(partner_id),
        generate_series(TIMESTAMP '2022-12-31 15:00:00', TIMESTAMP '2025-06-30 14:00:00', INTERVAL 1 HOUR) h(hour)
), missing AS (
    SELECT partner_id, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY partner_id ORDER BY hour) AS stretch
    FROM hours ANTI JOIN (SELECT partner_id, date_trunc('hour', report_hour_utc) AS hour FROM delivery_hourly) d USING (partner_id, hour)
)
SELECT partner_id, MIN(hour) AS first_hour, MAX(hour) AS last_hour, COUNT(*) AS hours
FROM missing GROUP BY partner_id, stretch
