-- with: build_daily_fact
-- Monthly spend and impressions by media and channel with share of the month.
WITH m AS (
    SELECT year, month, media, channel,
        CAST(SUM(partner_cost_usd) AS DECIMAL(24,6)) AS partner_cost_usd,
        CAST(SUM(impression_count) AS BIGINT) AS impression_count
    FROM build_daily_fact GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(partner_cost_usd AS DOUBLE)
    / CAST(NULLIF(SUM(partner_cost_usd) OVER (PARTITION BY year, month), 0) AS DOUBLE) AS share
FROM m
