-- with: scoped, classify_media
-- Period USD spend per media label at as_of 2025-05-15, for media with rows in either range.
WITH periods AS (
    SELECT * FROM (VALUES
        ('MTD', DATE '2025-05-01', DATE '2025-05-15', DATE '2024-05-01', DATE '2024-05-15'),
        ('QTD', DATE '2025-04-01', DATE '2025-05-15', DATE '2024-04-01', DATE '2024-05-15'),
        ('YTD', DATE '2025-01-01', DATE '2025-05-15', DATE '2024-01-01', DATE '2024-05-15')
    ) t(period, s, e, ps, pe)
), rows AS (
    SELECT x.d, x.partner_cost_usd, m.media FROM scoped x
    JOIN classify_media m ON x.ad_group_id IS NOT DISTINCT FROM m.ad_group_id AND x.campaign_id IS NOT DISTINCT FROM m.campaign_id
), agg AS (
    SELECT p.period, r.media,
        CAST(COALESCE(SUM(r.partner_cost_usd) FILTER (WHERE r.d BETWEEN p.s AND p.e), 0) AS DECIMAL(24,6)) AS current_usd,
        CAST(COALESCE(SUM(r.partner_cost_usd) FILTER (WHERE r.d BETWEEN p.ps AND p.pe), 0) AS DECIMAL(24,6)) AS previous_usd
    FROM periods p JOIN rows r ON r.d BETWEEN p.s AND p.e OR r.d BETWEEN p.ps AND p.pe
    GROUP BY p.period, r.media
)
SELECT period, media, current_usd, previous_usd,
    CASE WHEN previous_usd > 0 THEN CAST(current_usd AS DOUBLE) / CAST(previous_usd AS DOUBLE) - 1 END AS yoy_usd
FROM agg
