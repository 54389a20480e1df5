SELECT scope, record_key, sum(earlier)::BIGINT AS restored, sum(later)::BIGINT AS added, restored + added AS clicks
FROM (
    SELECT if(record_key = 'totalClicks', 'total', 'user') AS scope, record_key, clicks AS earlier, 0 AS later
    FROM ${upsert_count_table}
    UNION ALL SELECT 'user', user_name, 0, clicks FROM ${count_by_key}
    UNION ALL SELECT 'total', record_key, 0, clicks FROM ${lookup_click_total}
)
GROUP BY scope, record_key
