SELECT seq, station, count(*) OVER so_far AS reading_count,
    avg(temperature) OVER so_far AS temp_average, avg(humidity) OVER so_far AS humidity_average
FROM ${hot_fahrenheit_readings}
WINDOW so_far AS (PARTITION BY station ORDER BY seq)
