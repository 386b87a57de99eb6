-- Campaigns of the reported partners with connected-TV rows in 2023-01-01..2025-06-30.
SELECT h.campaign_id, COUNT(*) AS ctv_rows
FROM delivery_hourly h
JOIN device_types t ON h.device_type_id = t.device_type_id
WHERE h.partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk')
  AND CAST(h.report_hour_utc + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
  AND h.campaign_id IS NOT NULL
  AND lower(t.device_type_name) = 'connectedtv'
GROUP BY h.campaign_id
