-- with: scoped
-- Monthly cost structure with media and data shares of partner cost.
WITH m AS (
    SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
        CAST(COALESCE(SUM(advertiser_cost_usd), 0) AS DECIMAL(24,6)) AS advertiser_cost_usd,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
        CAST(COALESCE(SUM(media_cost_usd), 0) AS DECIMAL(24,6)) AS media_cost_usd,
        CAST(COALESCE(SUM(data_cost_usd), 0) AS DECIMAL(24,6)) AS data_cost_usd
    FROM scoped GROUP BY 1, 2
)
SELECT *, CAST(media_cost_usd AS DOUBLE) / CAST(NULLIF(partner_cost_usd, 0) AS DOUBLE) AS media_share,
    CAST(data_cost_usd AS DOUBLE) / CAST(NULLIF(partner_cost_usd, 0) AS DOUBLE) AS data_share
FROM m
