WITH paces AS (
    SELECT *, count(*) OVER (PARTITION BY user_name ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS pace
    FROM (SELECT DISTINCT user_name, ts FROM ${user_clicks})
)
SELECT user_name, max(pace) AS peak_clicks, first(ts ORDER BY pace DESC, ts) AS peak_ts,
    count(*) FILTER (pace >= 20) AS fast_clicks, count(*) AS clicks
FROM paces
GROUP BY user_name
HAVING peak_clicks >= 20
