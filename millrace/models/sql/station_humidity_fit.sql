SELECT station, count(*) AS readings, regr_slope(humidity, temperature) AS slope,
    regr_intercept(humidity, temperature) AS intercept, regr_r2(humidity, temperature) AS r_squared
FROM ${plausible_readings}
GROUP BY station
HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1 AND count(DISTINCT humidity) > 1
