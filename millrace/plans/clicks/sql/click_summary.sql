SELECT count(*) AS total, count(DISTINCT nullif(record_key, 'totalClicks')) AS active_users
FROM click_log
WHERE record_value IS NOT NULL
