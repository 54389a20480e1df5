SELECT (row_number() OVER (ORDER BY clicks DESC, user_name))::INT AS place, user_name, clicks,
    clicks / (SELECT count(record_value) FROM click_log) AS total_share
FROM ${count_by_key}
WHERE user_name <> 'totalClicks'
QUALIFY place <= 100
