-- Per dimension: names missing, padded, non-ASCII or over 100 characters.
WITH n AS (
    SELECT 'partner' AS dimension, partner_name AS name FROM partners
    UNION ALL SELECT 'advertiser', advertiser_name FROM advertisers
    UNION ALL SELECT 'campaign', campaign_name FROM campaigns
    UNION ALL SELECT 'ad_group', ad_group_name FROM ad_groups
    UNION ALL SELECT 'marketplace', marketplace_name FROM marketplaces
    UNION ALL SELECT 'device_type', device_type_name FROM device_types
)
SELECT dimension, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
    COUNT(*) FILTER (WHERE name LIKE ' %' OR name LIKE '% ') AS padded,
    COUNT(*) FILTER (WHERE regexp_matches(name, '[^\x00-\x7F]')) AS non_ascii,
    COUNT(*) FILTER (WHERE length(name) > 100) AS long_names
FROM n GROUP BY dimension
