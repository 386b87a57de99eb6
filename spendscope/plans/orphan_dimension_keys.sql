-- Ids in hourly delivery missing from their dimension table, with rows and spend.
WITH ids AS (
    SELECT 'partner' AS dimension, partner_id AS id, partner_cost_usd FROM delivery_hourly
    UNION ALL SELECT 'advertiser', advertiser_id, partner_cost_usd FROM delivery_hourly
    UNION ALL SELECT 'campaign', campaign_id, partner_cost_usd FROM delivery_hourly
    UNION ALL SELECT 'ad_group', ad_group_id, partner_cost_usd FROM delivery_hourly
    UNION ALL SELECT 'marketplace', CAST(marketplace_id AS VARCHAR), partner_cost_usd FROM delivery_hourly
    UNION ALL SELECT 'device_type', CAST(device_type_id AS VARCHAR), partner_cost_usd FROM delivery_hourly
), known AS (
    SELECT 'partner' AS dimension, partner_id AS id FROM partners
    UNION ALL SELECT 'advertiser', advertiser_id FROM advertisers
    UNION ALL SELECT 'campaign', campaign_id FROM campaigns
    UNION ALL SELECT 'ad_group', ad_group_id FROM ad_groups
    UNION ALL SELECT 'marketplace', CAST(marketplace_id AS VARCHAR) FROM marketplaces
    UNION ALL SELECT 'device_type', CAST(device_type_id AS VARCHAR) FROM device_types
)
SELECT dimension, id, COUNT(*) AS rows, CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
FROM ids
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = ids.dimension AND k.id = ids.id)
GROUP BY dimension, id
