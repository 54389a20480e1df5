WITH pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_name ORDER BY ts) AS pause_us
    FROM ${user_clicks}
), numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (PARTITION BY user_name ORDER BY ts) AS visit FROM pauses
)
SELECT user_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS clicks
FROM numbered
GROUP BY user_name, visit
