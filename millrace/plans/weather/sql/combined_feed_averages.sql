SELECT station, count(*) FILTER (feed = 'line') AS line_readings, count(*) FILTER (feed = 'json') AS json_readings,
    avg(temperature * 1.8 + 32) AS temp_average, avg(humidity) AS humidity_average
FROM (
    SELECT 'line' AS feed, station, temperature, humidity FROM ${parse_readings}
    UNION ALL
    SELECT 'json', station, temperature, humidity FROM ${decode_readings_json} WHERE station IS NOT NULL
)
WHERE temperature > 30 AND NOT isnan(temperature)
GROUP BY station
