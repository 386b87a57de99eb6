-- with: scoped
-- The ten advertisers with the most partner spend per local month.
WITH t AS (
    SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, advertiser_id,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM scoped GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY partner_cost_usd DESC, advertiser_id) AS INT) AS rank,
        CAST(partner_cost_usd AS DOUBLE)
            / CAST(NULLIF(SUM(partner_cost_usd) OVER (PARTITION BY year, month), 0) AS DOUBLE) AS share
    FROM t
)
SELECT r.year, r.month, r.rank, r.advertiser_id, a.advertiser_name, r.partner_cost_usd, r.share
FROM r LEFT JOIN advertisers a ON r.advertiser_id = a.advertiser_id
WHERE r.rank <= 10
