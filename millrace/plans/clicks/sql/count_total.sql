SELECT 'totalClicks' AS record_key, count(record_value) AS clicks FROM click_log HAVING clicks > 0
