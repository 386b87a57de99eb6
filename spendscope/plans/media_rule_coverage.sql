-- with: scoped, classify_media
-- Spend by the step of the media rules that gave the label. The ad-group step is
-- recognised by its keywords, the campaign step by its own.
WITH labelled AS (
    SELECT s.partner_cost_usd AS usd, m.media,
        CASE
            WHEN regexp_matches(lower(m.ad_group_name), 'abema|tver|open|hulu|sp500|dazn|netflix|niconico|spotv|gyao|radiko|spotify|gumgum|ogury|smartnews|teads|fluct')
                THEN 'ad_group_name'
            WHEN regexp_matches(lower(m.campaign_name), 'tver|spotify|netflix|fluct')
                OR (lower(m.campaign_name) LIKE '%open%' AND lower(m.campaign_name) NOT LIKE '%openpath%')
                THEN 'campaign_name'
            WHEN m.media <> 'Not specified' THEN 'campaign_id'
            ELSE 'default'
        END AS rule_step
    FROM scoped s
    JOIN classify_media m
        ON s.ad_group_id IS NOT DISTINCT FROM m.ad_group_id AND s.campaign_id IS NOT DISTINCT FROM m.campaign_id
), grouped AS (
    SELECT rule_step, media, COUNT(*) AS delivery_rows, CAST(COALESCE(SUM(usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd
    FROM labelled GROUP BY 1, 2
)
SELECT *,
    CAST(partner_cost_usd AS DOUBLE) / NULLIF(CAST(SUM(partner_cost_usd) OVER () AS DOUBLE), 0) AS spend_share,
    CAST(SUM(partner_cost_usd) OVER (PARTITION BY rule_step) AS DOUBLE)
        / NULLIF(CAST(SUM(partner_cost_usd) OVER () AS DOUBLE), 0) AS step_share
FROM grouped
