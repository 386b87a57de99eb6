-- with: scoped, classify_media
-- Each campaign's price and click rate beside the median of its quarter and media.
WITH totals AS (
    SELECT CAST(year(s.d) AS INT) AS year, CAST(quarter(s.d) AS INT) AS quarter, m.media, s.campaign_id,
        CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
        CAST(COALESCE(SUM(impression_count), 0) AS BIGINT) AS impressions,
        CAST(COALESCE(SUM(click_count), 0) AS BIGINT) AS clicks
    FROM scoped s
    JOIN classify_media m ON s.ad_group_id IS NOT DISTINCT FROM m.ad_group_id AND s.campaign_id = m.campaign_id
    GROUP BY 1, 2, 3, 4
), rates AS (
    SELECT *, CAST(partner_cost_usd AS DOUBLE) / impressions * 1000 AS cpm, CAST(clicks AS DOUBLE) / impressions AS ctr
    FROM totals WHERE impressions > 0
)
SELECT *, COUNT(*) OVER peers AS campaigns, MEDIAN(cpm) OVER peers AS median_cpm, MEDIAN(ctr) OVER peers AS median_ctr
FROM rates WINDOW peers AS (PARTITION BY year, quarter, media)
