SELECT user_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS clicks
FROM ${user_clicks}
GROUP BY user_name, hour_start
