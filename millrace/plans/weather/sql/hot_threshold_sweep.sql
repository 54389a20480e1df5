SELECT threshold_c::INT AS threshold_c, count(station) AS readings, count(DISTINCT station) AS stations,
    avg(temperature * 1.8 + 32) AS temp_average, avg(humidity) AS humidity_average
FROM range(20, 46) thresholds(threshold_c)
LEFT JOIN (SELECT * FROM ${parse_readings} WHERE isfinite(temperature) AND isfinite(humidity))
    ON temperature > threshold_c
GROUP BY threshold_c
