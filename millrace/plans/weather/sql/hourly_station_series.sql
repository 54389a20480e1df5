WITH hours AS (
    SELECT station, floor(epoch(ts) / 3600)::BIGINT AS hour_number, count(*) AS readings,
        avg(temperature * 1.8 + 32) AS temperature, avg(humidity) AS humidity
    FROM ${plausible_readings}
    GROUP BY station, hour_number
), slopes AS (
    SELECT *, lead(hour_number) OVER later - hour_number AS distance,
        lead(temperature) OVER later - temperature AS warming, lead(humidity) OVER later - humidity AS moistening
    FROM hours
    WINDOW later AS (PARTITION BY station ORDER BY hour_number)
)
SELECT station, to_timestamp(hour_number * 3600) AS hour_start, readings, temperature, humidity FROM hours
UNION ALL
SELECT station, to_timestamp((hour_number + step) * 3600), 0,
    temperature + warming * step / distance, humidity + moistening * step / distance
FROM (SELECT *, unnest(range(1, distance)) AS step FROM slopes WHERE distance <= 7)
