-- with: period_kpis
-- Display labels per period: spend, growth and achievement text, capped progress and band.
SELECT period,
    CASE WHEN achievement IS NULL OR achievement = 0 THEN '—' ELSE format('{:.1f}', achievement * 100) || '%' END AS achievement_label,
    '$' || format('{:,.0f}', current_usd) AS spend_usd_label,
    '¥' || format('{:,.0f}', current_local) AS spend_local_label,
    CASE WHEN yoy_usd IS NULL OR yoy_usd = 0 THEN '—' ELSE format('{:.1f}', yoy_usd * 100) || '% YoY' END AS yoy_usd_label,
    CASE WHEN yoy_local IS NULL OR yoy_local = 0 THEN '—' ELSE format('{:.1f}', yoy_local * 100) || '% YoY' END AS yoy_local_label,
    'Actual $' || format('{:,.0f}', current_usd) || ' / Budget $' || format('{:,.0f}', budget_usd) AS budget_label,
    least(COALESCE(achievement, 0.0), 1.2) * 100 AS progress_pct,
    format('{:.1f}', COALESCE(achievement, 0.0) * 100) || '%' AS progress_label,
    CASE WHEN COALESCE(achievement, 0.0) >= 1.0 THEN 'met' WHEN COALESCE(achievement, 0.0) >= 0.8 THEN 'near' ELSE 'behind' END AS band
FROM period_kpis
