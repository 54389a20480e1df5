WITH hot AS (
    SELECT station, make_timestamp(epoch_us(ts))::DATE AS event_date, temperature
    FROM ${filter_hot}
    WHERE isfinite(temperature)
), runs AS (
    SELECT *, event_date - (dense_rank() OVER (PARTITION BY station ORDER BY event_date))::INT AS run FROM hot
)
SELECT station, min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_date)::INT AS hot_days, count(*) AS hot_readings, max(temperature) * 1.8 + 32 AS temp_max
FROM runs
GROUP BY station, run
HAVING hot_days >= 3
