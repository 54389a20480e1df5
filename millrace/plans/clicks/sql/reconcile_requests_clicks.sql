WITH requested AS (
    SELECT make_timestamp(epoch_us(ts))::DATE AS event_date, user_name, count(*) AS sent
    FROM ${distinct_requests}
    GROUP BY ALL
), logged AS (
    SELECT event_date, user_name, count(*) AS stored
    FROM ${user_clicks}
    WHERE event_date IN (SELECT event_date FROM requested)
    GROUP BY ALL
)
SELECT event_date, user_name, coalesce(sent, 0) AS requests, coalesce(stored, 0) AS clicks,
    if(requests > clicks, 'lost', 'surplus') AS finding
FROM requested FULL JOIN logged USING (event_date, user_name)
WHERE requests <> clicks
