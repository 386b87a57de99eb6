-- with: build_daily_fact
-- Campaigns whose fact rows fall to 'Not specified' media.
SELECT campaign_id, MAX(campaign_name) AS campaign_name, COUNT(*) AS fact_rows,
    COUNT(DISTINCT ad_group_id) AS ad_groups,
    CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
FROM build_daily_fact WHERE media = 'Not specified' GROUP BY campaign_id
