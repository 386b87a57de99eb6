-- Hourly rows whose reported parent id differs from the parent in the dimension tables.
WITH r AS (
    SELECT 'ad_group_campaign' AS level, h.ad_group_id AS child_id, h.campaign_id AS reported_parent_id,
        g.campaign_id AS dimension_parent_id, h.partner_cost_usd
    FROM delivery_hourly h JOIN ad_groups g ON h.ad_group_id = g.ad_group_id
    UNION ALL
    SELECT 'campaign_advertiser', h.campaign_id, h.advertiser_id, c.advertiser_id, h.partner_cost_usd
    FROM delivery_hourly h JOIN campaigns c ON h.campaign_id = c.campaign_id
    UNION ALL
    SELECT 'advertiser_partner', h.advertiser_id, h.partner_id, a.partner_id, h.partner_cost_usd
    FROM delivery_hourly h JOIN advertisers a ON h.advertiser_id = a.advertiser_id
)
SELECT level, child_id, reported_parent_id, dimension_parent_id, COUNT(*) AS rows,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
FROM r WHERE reported_parent_id IS DISTINCT FROM dimension_parent_id
GROUP BY level, child_id, reported_parent_id, dimension_parent_id
