WITH counted AS (
    SELECT 'station' AS scope, station AS record_key, ts FROM ${filter_hot}
    UNION ALL SELECT 'user', user_name, ts FROM ${user_clicks}
    UNION ALL SELECT 'total', 'totalClicks', ts FROM click_log WHERE record_value IS NOT NULL
), published AS (
    SELECT 'station' AS scope, * FROM ${format_averages} UNION ALL SELECT * FROM ${click_counts}
)
SELECT scope, record_key, count(*) FILTER (ts < TIMESTAMPTZ '2025-06-23 00:00:00+00') AS expired,
    count(*) FILTER (ts >= TIMESTAMPTZ '2025-06-23 00:00:00+00') AS retained, record_value
FROM counted JOIN published USING (scope, record_key)
GROUP BY scope, record_key, record_value
