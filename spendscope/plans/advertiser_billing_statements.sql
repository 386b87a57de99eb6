-- Every row on the first statement, from its delivery month on, that closes at or after its load.
WITH months AS (
    SELECT CAST(m AS DATE) AS statement_month, m + INTERVAL 1 MONTH AS closes
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2027-12-01', INTERVAL 1 MONTH) AS g(m)
), source AS (
    SELECT *, CAST(date_trunc('month', report_hour_utc + INTERVAL 9 HOUR) AS DATE) AS delivered
    FROM delivery_hourly
), keys AS (
    SELECT delivered, loaded_at, MIN(statement_month) AS statement_month
    FROM (SELECT DISTINCT delivered, loaded_at FROM source) k
    JOIN months m ON m.statement_month >= k.delivered AND m.closes >= k.loaded_at
    GROUP BY 1, 2
)
SELECT statement_month, advertiser_id, ANY_VALUE(advertiser_name) AS advertiser_name,
    CAST(COALESCE(SUM(advertiser_cost_local) FILTER (delivered = statement_month), 0) AS DECIMAL(24,6)) AS delivered_local,
    CAST(COALESCE(SUM(advertiser_cost_local) FILTER (delivered < statement_month), 0) AS DECIMAL(24,6)) AS adjustment_local,
    CAST(COALESCE(SUM(advertiser_cost_usd) FILTER (delivered = statement_month), 0) AS DECIMAL(24,6)) AS delivered_usd,
    CAST(COALESCE(SUM(advertiser_cost_usd) FILTER (delivered < statement_month), 0) AS DECIMAL(24,6)) AS adjustment_usd,
    COUNT(*) FILTER (delivered < statement_month) AS adjustment_rows
FROM source JOIN keys USING (delivered, loaded_at) LEFT JOIN advertisers USING (advertiser_id)
GROUP BY 1, 2
