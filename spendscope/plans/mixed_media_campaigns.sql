-- with: classify_media
-- Campaigns whose ad groups carry two or more media labels.
SELECT campaign_id, COUNT(DISTINCT media) AS media_count, list_sort(list(DISTINCT media)) AS labels,
    COUNT(DISTINCT ad_group_id) AS ad_groups
FROM classify_media WHERE campaign_id IS NOT NULL
GROUP BY campaign_id HAVING COUNT(DISTINCT media) >= 2
