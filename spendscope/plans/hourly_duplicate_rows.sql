-- Hourly rows stored more than once, with their number of copies.
SELECT *, COUNT(*) AS copies FROM delivery_hourly GROUP BY ALL HAVING COUNT(*) > 1
