WITH days AS (
    SELECT DISTINCT user_name, event_date AS seen, min(event_date) OVER (PARTITION BY user_name) AS first_seen
    FROM ${user_clicks}
    WHERE user_name <> 'totalClicks'
)
SELECT event_date, count(*) FILTER (seen = event_date) AS active_users,
    count(*) FILTER (first_seen = event_date) AS new_users,
    count(DISTINCT user_name) FILTER (seen > event_date - 7) AS active_7d, count(DISTINCT user_name) AS users_so_far
FROM (SELECT DISTINCT seen AS event_date FROM days) JOIN days ON seen <= event_date
GROUP BY event_date
