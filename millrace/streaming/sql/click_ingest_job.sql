SELECT request_id, ts, user_name AS record_key, 'click' AS record_value FROM ${distinct_requests}
