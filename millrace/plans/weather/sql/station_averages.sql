SELECT station, sum(temperature) AS temp_sum, count(*) AS temp_count, avg(temperature) AS temp_average,
    sum(humidity) AS humidity_sum, count(*) AS humidity_count, avg(humidity) AS humidity_average
FROM ${hot_fahrenheit_readings}
GROUP BY station
