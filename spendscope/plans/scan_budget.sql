-- The budget lines as stored.
SELECT year, month, partner_cost_usd, partner_cost_local FROM budget_lines
