WITH per_user AS (
    SELECT DISTINCT user_name, ts, count(*) OVER (PARTITION BY user_name ORDER BY ts) AS clicks FROM ${user_clicks}
), overall AS (
    SELECT DISTINCT ts, count(record_value) OVER (ORDER BY ts) AS clicks FROM click_log
)
SELECT lookup_id, asked.ts, if(by_user, 'user', 'total') AS scope,
    coalesce(if(by_user, per_user.clicks, overall.clicks), 0) AS clicks
FROM (SELECT DISTINCT * FROM count_lookups) asked
ASOF LEFT JOIN per_user ON user_id = user_name AND asked.ts >= per_user.ts
ASOF LEFT JOIN overall ON asked.ts >= overall.ts
