-- with: scoped
-- Local days up to 2025-03-30 whose spend changed after the 2025-03-31 00:00 UTC load cutoff.
SELECT d AS local_date,
    CAST(COALESCE(SUM(partner_cost_usd) FILTER (WHERE loaded_at <= TIMESTAMP '2025-03-31 00:00:00'), 0) AS DECIMAL(24,6)) AS as_of_usd,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS final_usd,
    CAST(COALESCE(SUM(partner_cost_usd), 0) - COALESCE(SUM(partner_cost_usd) FILTER (WHERE loaded_at <= TIMESTAMP '2025-03-31 00:00:00'), 0) AS DECIMAL(24,6)) AS delta_usd,
    COUNT(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-03-31 00:00:00') AS late_rows
FROM scoped WHERE d <= DATE '2025-03-30'
GROUP BY d HAVING COUNT(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-03-31 00:00:00') > 0
