-- with: period_kpis
-- Last-year and this-year spend per period and currency with amount labels.
SELECT period, 'JPY' AS currency, 'Last Year' AS year_label, previous_local AS amount, '¥' || format('{:,.0f}', previous_local) AS amount_label FROM period_kpis
UNION ALL SELECT period, 'JPY', 'This Year', current_local, '¥' || format('{:,.0f}', current_local) FROM period_kpis
UNION ALL SELECT period, 'USD', 'Last Year', previous_usd, '$' || format('{:,.0f}', previous_usd) FROM period_kpis
UNION ALL SELECT period, 'USD', 'This Year', current_usd, '$' || format('{:,.0f}', current_usd) FROM period_kpis
