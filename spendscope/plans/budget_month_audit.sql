-- Every month between the first and last budget month with lines, amounts and status.
WITH b AS (SELECT * FROM budget_lines WHERE month BETWEEN 1 AND 12),
span AS (SELECT MIN(year * 12 + month - 1) AS lo, MAX(year * 12 + month - 1) AS hi FROM b),
months AS (SELECT i FROM span, range(span.lo, span.hi + 1) t(i) WHERE span.lo IS NOT NULL),
agg AS (
    SELECT year * 12 + month - 1 AS i, COUNT(*) AS lines,
        CAST(SUM(partner_cost_usd) AS DECIMAL(24,6)) AS usd, CAST(SUM(partner_cost_local) AS DECIMAL(24,6)) AS local
    FROM b GROUP BY 1
)
SELECT CAST(m.i // 12 AS INT) AS year, CAST(m.i % 12 + 1 AS INT) AS month, CAST(COALESCE(a.lines, 0) AS BIGINT) AS lines,
    a.usd, a.local,
    CASE WHEN COALESCE(a.lines, 0) = 0 THEN 'missing' WHEN a.lines > 1 THEN 'repeated'
         WHEN a.usd = 0 THEN 'zero' ELSE 'ok' END AS status
FROM months m LEFT JOIN agg a ON a.i = m.i
