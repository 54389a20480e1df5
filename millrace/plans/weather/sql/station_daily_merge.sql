SELECT station, make_timestamp(epoch_us(ts))::DATE AS event_date,
    count(*) AS readings, count(*) FILTER (temperature > 30) AS hot_readings,
    min(temperature * 1.8 + 32) AS temp_min, max(temperature * 1.8 + 32) AS temp_max,
    avg(temperature * 1.8 + 32) AS temp_mean, avg(humidity) AS humidity_mean
FROM ${parse_readings}
WHERE isfinite(temperature) AND isfinite(humidity)
GROUP BY station, event_date
