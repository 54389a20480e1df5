WITH marked AS (
    SELECT *, isfinite(temperature) AND isfinite(humidity) AS good FROM ${hot_fahrenheit_readings}
), spoiled AS (
    SELECT *, min(if(good, NULL, seq)) OVER (PARTITION BY station) AS first_bad_seq FROM marked
)
SELECT station, first_bad_seq, count(*) FILTER (NOT good) AS bad_readings, count(*) FILTER (good) AS good_readings,
    count(*) FILTER (seq >= first_bad_seq) AS spoiled_updates,
    avg(temperature) FILTER (good) AS temp_average, avg(humidity) FILTER (good) AS humidity_average
FROM spoiled
WHERE first_bad_seq IS NOT NULL
GROUP BY station, first_bad_seq
