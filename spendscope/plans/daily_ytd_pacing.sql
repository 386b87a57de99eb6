-- with: scoped
-- Year-to-date spend for every day of 2025-01-01..2025-06-30 against last year and budget to date.
WITH days AS (
    SELECT CAST(x AS DATE) AS local_date FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(x)
), calc AS (
    SELECT days.local_date,
        (SELECT CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) FROM scoped
         WHERE d BETWEEN DATE '2025-01-01' AND days.local_date) AS ytd_usd,
        (SELECT CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) FROM scoped
         WHERE d BETWEEN DATE '2024-01-01' AND CAST(days.local_date - INTERVAL 1 YEAR AS DATE)) AS prior_ytd_usd,
        (SELECT CAST(COALESCE(SUM(partner_cost_usd), 0) AS DECIMAL(24,6)) FROM budget_lines
         WHERE year = 2025 AND month BETWEEN 1 AND month(days.local_date)) AS budget_to_date
    FROM days
)
SELECT local_date, ytd_usd, prior_ytd_usd,
    CASE WHEN prior_ytd_usd > 0 THEN CAST(ytd_usd AS DOUBLE) / CAST(prior_ytd_usd AS DOUBLE) - 1 END AS yoy,
    budget_to_date,
    CASE WHEN budget_to_date > 0 THEN CAST(ytd_usd AS DOUBLE) / CAST(budget_to_date AS DOUBLE) END AS achievement
FROM calc
