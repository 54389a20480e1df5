SELECT user_name, count(*) AS clicks FROM ${user_clicks} GROUP BY user_name
