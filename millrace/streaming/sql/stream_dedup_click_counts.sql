SELECT user_name, count(DISTINCT (ts, record_value)) AS clicks, count(*) - clicks AS resends
FROM ${user_clicks}
GROUP BY user_name
