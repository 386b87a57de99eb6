-- Yen per dollar implied by each advertiser's monthly partner cost.
SELECT advertiser_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, COUNT(*) AS rows,
    CAST(SUM(partner_cost_usd) AS DECIMAL(24,6)) AS usd, CAST(SUM(partner_cost_local) AS DECIMAL(24,6)) AS local,
    CAST(SUM(partner_cost_local) AS DOUBLE) / CAST(NULLIF(SUM(partner_cost_usd), 0) AS DOUBLE) AS rate
FROM (SELECT *, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) AS d FROM delivery_hourly
      WHERE partner_cost_usd IS NOT NULL AND partner_cost_local IS NOT NULL) h
GROUP BY 1, 2, 3
