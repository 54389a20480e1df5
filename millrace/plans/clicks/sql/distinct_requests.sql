SELECT DISTINCT request_id, ts,
    coalesce(regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'anonymous') AS user_name
FROM click_requests
