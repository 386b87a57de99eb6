-- Media of every distinct (ad group, campaign) pair in delivery: ad-group name
-- keywords, then campaign name keywords, then exact campaign ids.
SELECT p.ad_group_id, p.campaign_id, g.ad_group_name, c.campaign_name,
    CASE
        WHEN lower(g.ad_group_name) LIKE '%abema%' THEN 'ABEMA'
        WHEN lower(g.ad_group_name) LIKE '%tver%' OR lower(g.ad_group_name) LIKE '%openpath%' THEN 'TVer'
        WHEN lower(g.ad_group_name) LIKE '%hulu%' THEN 'Hulu'
        WHEN lower(g.ad_group_name) LIKE '%sp500%' THEN 'SP500+'
        WHEN lower(g.ad_group_name) LIKE '%dazn%' THEN 'DAZN'
        WHEN lower(g.ad_group_name) LIKE '%netflix%' THEN 'Netflix'
        WHEN lower(g.ad_group_name) LIKE '%niconico%' THEN 'niconico'
        WHEN lower(g.ad_group_name) LIKE '%spotv%' THEN 'Spotv'
        WHEN lower(g.ad_group_name) LIKE '%gyao%' THEN 'GyaO'
        WHEN lower(g.ad_group_name) LIKE '%radiko%' THEN 'Radiko'
        WHEN lower(g.ad_group_name) LIKE '%spotify%' THEN 'Spotify'
        WHEN lower(g.ad_group_name) LIKE '%gumgum%' THEN 'GumGum'
        WHEN lower(g.ad_group_name) LIKE '%ogury%' THEN 'Ogury'
        WHEN lower(g.ad_group_name) LIKE '%open%' AND lower(g.ad_group_name) NOT LIKE '%openpath%' THEN 'Open'
        WHEN lower(g.ad_group_name) LIKE '%smartnews%' THEN 'SmartNews'
        WHEN lower(g.ad_group_name) LIKE '%teads%' THEN 'Teads'
        WHEN lower(g.ad_group_name) LIKE '%fluct%' THEN 'Fluct'
        WHEN lower(c.campaign_name) LIKE '%tver%' THEN 'TVer'
        WHEN lower(c.campaign_name) LIKE '%spotify%' THEN 'Spotify'
        WHEN lower(c.campaign_name) LIKE '%netflix%' THEN 'Netflix'
        WHEN lower(c.campaign_name) LIKE '%fluct%' THEN 'Fluct'
        WHEN lower(c.campaign_name) LIKE '%open%' AND lower(c.campaign_name) NOT LIKE '%openpath%' THEN 'Open'
        WHEN p.campaign_id = '7zhqiv52l' THEN 'LiveBoard'
        WHEN p.campaign_id = 'lmjip1hnr' THEN 'Spotify'
        WHEN p.campaign_id IN ('8gycgejk7', '48bj01pgu') THEN 'Netflix'
        WHEN p.campaign_id IN ('4nakqe9j3', 'gy58jgfw2') THEN 'TVer'
        WHEN p.campaign_id = 'n8p9tuu2a' THEN 'niconico'
        WHEN p.campaign_id = 'bb3o36md0' THEN 'SP500+'
        ELSE 'Not specified'
    END AS media
FROM (SELECT DISTINCT ad_group_id, campaign_id FROM delivery_hourly) p
LEFT JOIN ad_groups g ON p.ad_group_id = g.ad_group_id
LEFT JOIN campaigns c ON p.campaign_id = c.campaign_id
