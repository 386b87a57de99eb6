-- with: scoped
-- Period spend per reported partner at as_of 2025-05-15, every partner and period present.
WITH periods AS (
    SELECT * FROM (VALUES
        ('MTD', DATE '2025-05-01', DATE '2025-05-15', DATE '2024-05-01', DATE '2024-05-15'),
        ('QTD', DATE '2025-04-01', DATE '2025-05-15', DATE '2024-04-01', DATE '2024-05-15'),
        ('YTD', DATE '2025-01-01', DATE '2025-05-15', DATE '2024-01-01', DATE '2024-05-15')
    ) t(period, s, e, ps, pe)
), grid AS (
    SELECT * FROM periods, (VALUES ('pdjrizlyl'), ('mzsbmgc6g'), ('tscmlm7nk')) p(partner_id)
), sums AS (
    SELECT g.period, g.partner_id,
        CAST(COALESCE(SUM(x.partner_cost_local) FILTER (WHERE x.d BETWEEN g.s AND g.e), 0) AS DECIMAL(24,6)) AS current_local,
        CAST(COALESCE(SUM(x.partner_cost_usd) FILTER (WHERE x.d BETWEEN g.s AND g.e), 0) AS DECIMAL(24,6)) AS current_usd,
        CAST(COALESCE(SUM(x.partner_cost_local) FILTER (WHERE x.d BETWEEN g.ps AND g.pe), 0) AS DECIMAL(24,6)) AS previous_local,
        CAST(COALESCE(SUM(x.partner_cost_usd) FILTER (WHERE x.d BETWEEN g.ps AND g.pe), 0) AS DECIMAL(24,6)) AS previous_usd
    FROM grid g LEFT JOIN scoped x ON x.partner_id = g.partner_id
    GROUP BY g.period, g.partner_id
)
SELECT s.period, s.partner_id, p.partner_name, s.current_local, s.current_usd, s.previous_local, s.previous_usd,
    CASE WHEN previous_local > 0 THEN CAST(current_local AS DOUBLE) / CAST(previous_local AS DOUBLE) - 1 END AS yoy_local,
    CASE WHEN previous_usd > 0 THEN CAST(current_usd AS DOUBLE) / CAST(previous_usd AS DOUBLE) - 1 END AS yoy_usd
FROM sums s LEFT JOIN partners p ON s.partner_id = p.partner_id
