-- with: classify_media
-- Channel of every distinct (ad group, campaign, channel code) in delivery.
SELECT t.ad_group_id, t.campaign_id, t.channel_id, m.media,
    CASE
        WHEN m.media IN ('ABEMA', 'DAZN', 'GyaO', 'Hulu', 'Netflix', 'Spotv', 'TVer') THEN 'CTV/OTT'
        WHEN t.channel_id = 0 THEN 'Other'
        WHEN t.channel_id = 1 THEN 'Display'
        WHEN t.channel_id = 2 THEN 'Video'
        WHEN t.channel_id = 3 THEN 'Audio'
        WHEN t.channel_id = 4 THEN 'CTV/TV'
        WHEN t.channel_id = 5 THEN 'NativeDisplay'
        WHEN t.channel_id = 6 THEN 'NativeVideo'
        WHEN t.channel_id = 7 THEN 'OutOfHome'
    END AS channel
FROM (SELECT DISTINCT ad_group_id, campaign_id, channel_id FROM delivery_hourly) t
JOIN classify_media m
  ON t.ad_group_id IS NOT DISTINCT FROM m.ad_group_id AND t.campaign_id IS NOT DISTINCT FROM m.campaign_id
