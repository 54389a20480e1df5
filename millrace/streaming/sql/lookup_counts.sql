SELECT DISTINCT lookup_id, if(by_user, 'user', 'total') AS scope,
    if(by_user, coalesce(counts.clicks, 0), (SELECT count(record_value) FROM click_log)) AS clicks
FROM count_lookups LEFT JOIN ${count_by_key} counts ON user_id = user_name
