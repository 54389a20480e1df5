SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY max(temperature) DESC, station))::INT AS place,
    station, max(temperature) * 1.8 + 32 AS temp_max, first(ts ORDER BY temperature DESC, ts) AS peak_ts,
    count(*) AS hot_readings
FROM ${plausible_readings}
WHERE temperature > 30
GROUP BY event_date, station
QUALIFY place <= 10
