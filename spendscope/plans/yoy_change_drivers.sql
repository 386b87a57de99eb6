-- with: scoped
-- Year-to-date spend per advertiser against the same days last year.
WITH now AS (
    SELECT advertiser_id, COALESCE(SUM(partner_cost_usd), 0) AS usd
    FROM scoped WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-05-15' GROUP BY 1
), before AS (
    SELECT advertiser_id, COALESCE(SUM(partner_cost_usd), 0) AS usd
    FROM scoped WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-05-15' GROUP BY 1
), both_years AS (
    SELECT advertiser_id, CAST(COALESCE(n.usd, 0) AS DECIMAL(24,6)) AS current_usd,
        CAST(COALESCE(b.usd, 0) AS DECIMAL(24,6)) AS previous_usd,
        CAST(COALESCE(n.usd, 0) - COALESCE(b.usd, 0) AS DECIMAL(24,6)) AS change_usd,
        CASE WHEN b.usd IS NULL THEN 'new' WHEN n.usd IS NULL THEN 'lost' WHEN n.usd > b.usd THEN 'grown'
            WHEN n.usd < b.usd THEN 'shrunk' ELSE 'unchanged' END AS status
    FROM now n FULL JOIN before b USING (advertiser_id)
)
SELECT advertiser_id, advertiser_name, current_usd, previous_usd, change_usd, status,
    CASE WHEN SUM(previous_usd) OVER () > 0
        THEN CAST(change_usd AS DOUBLE) / CAST(SUM(previous_usd) OVER () AS DOUBLE) END AS growth_points
FROM both_years LEFT JOIN advertisers USING (advertiser_id)
