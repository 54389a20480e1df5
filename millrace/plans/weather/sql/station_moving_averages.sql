SELECT seq, station, ts, count(*) OVER last_day AS readings,
    avg(temperature) OVER last_day AS temp_average, avg(humidity) OVER last_day AS humidity_average
FROM ${hot_fahrenheit_readings}
WHERE isfinite(temperature) AND isfinite(humidity)
WINDOW last_day AS (PARTITION BY station ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
