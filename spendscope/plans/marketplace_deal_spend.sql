-- with: scoped
-- Monthly spend by marketplace name and private-deal use.
SELECT CAST(year(s.d) AS INT) AS year, CAST(month(s.d) AS INT) AS month, m.marketplace_name,
    s.deal_id IS NOT NULL AS has_deal, COUNT(*) AS rows,
    CAST(COALESCE(SUM(s.partner_cost_usd), 0) AS DECIMAL(24,6)) AS partner_cost_usd,
    CAST(COALESCE(SUM(s.impression_count), 0) AS BIGINT) AS impression_count
FROM scoped s LEFT JOIN marketplaces m ON s.marketplace_id = m.marketplace_id
GROUP BY 1, 2, 3, 4
