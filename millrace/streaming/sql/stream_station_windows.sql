SELECT station, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 86400) AS window_end,
    count(*) AS readings, avg(temperature) AS temp_average, avg(humidity) AS humidity_average
FROM (SELECT *, (floor(epoch(ts) / 21600) - unnest(range(4))) * 21600 AS start_s FROM ${hot_fahrenheit_readings})
GROUP BY station, start_s
