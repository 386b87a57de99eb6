-- with: scoped
-- Latest local delivery date beside the latest refresh time.
SELECT (SELECT strftime(MAX(d), '%Y-%m-%d') FROM scoped) AS latest_data_date,
    COALESCE(MAX(last_updated), '—') AS updated_at
FROM refresh_stamps
HAVING COUNT(*) > 0
