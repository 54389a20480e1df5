SELECT request_id AS seq, ts, user_name AS record_key, 'click' AS record_value
FROM ${distinct_requests}
WHERE user_name <> ''
