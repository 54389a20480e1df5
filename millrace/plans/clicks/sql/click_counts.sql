SELECT 'user' AS scope, user_name AS record_key, clicks::VARCHAR AS record_value FROM ${count_by_key}
UNION ALL
SELECT 'total', record_key, clicks::VARCHAR FROM ${count_total}
