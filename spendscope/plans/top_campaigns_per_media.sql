-- with: classify_media, fact_groups
-- The five campaigns with the most partner spend per media and local quarter.
WITH t AS (
    SELECT CAST(year(local_date) AS INT) AS year, CAST(quarter(local_date) AS INT) AS quarter, media, campaign_id,
        MAX(campaign_name) AS campaign_name,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM fact_groups WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, quarter, media ORDER BY partner_cost_usd DESC, campaign_id) AS INT) AS rank
    FROM t
)
SELECT year, quarter, media, rank, campaign_id, campaign_name, partner_cost_usd FROM r WHERE rank <= 5
