SELECT ['hour', 'day', '', 'all'][grouping(day_name, hour_name) + 1] AS grain,
    coalesce(hour_name, day_name, 'all') AS period_name, count(*) AS clicks,
    count(*) - count(record_key) AS keyless_clicks, count(DISTINCT record_key) AS users
FROM (
    SELECT record_key, strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H') AS hour_name, hour_name[:10] AS day_name
    FROM click_log
    WHERE record_value IS NOT NULL
)
GROUP BY ROLLUP (day_name, hour_name)
