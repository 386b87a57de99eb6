-- Dimension ids held by more than one row of their table.
WITH known AS (
    SELECT 'partner' AS dimension, partner_id AS id FROM partners
    UNION ALL SELECT 'advertiser', advertiser_id FROM advertisers
    UNION ALL SELECT 'campaign', campaign_id FROM campaigns
    UNION ALL SELECT 'ad_group', ad_group_id FROM ad_groups
    UNION ALL SELECT 'marketplace', CAST(marketplace_id AS VARCHAR) FROM marketplaces
    UNION ALL SELECT 'device_type', CAST(device_type_id AS VARCHAR) FROM device_types
)
SELECT dimension, id, COUNT(*) AS copies FROM known WHERE id IS NOT NULL
GROUP BY dimension, id HAVING COUNT(*) > 1
