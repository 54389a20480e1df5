WITH erased AS (
    SELECT record_key AS user_name
    FROM ${typed_count_updates}
    WHERE usable AND record_key <> 'totalClicks'
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key) AND clicks IS NULL
), stored AS (
    SELECT 'click_log' AS log_name, seq AS record_id, ts, record_key AS user_name FROM click_log
    UNION ALL SELECT 'count_lookups', lookup_id, ts, user_id FROM count_lookups
    UNION ALL SELECT 'click_requests', request_id, ts, user_name
    FROM click_requests JOIN ${distinct_requests} USING (request_id, ts)
)
SELECT *, count(*) AS copies FROM stored ANTI JOIN erased USING (user_name) GROUP BY ALL
