WITH gaps AS (
    SELECT station, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS silent_from, ts AS silent_until,
        epoch_us(ts) - epoch_us(silent_from) AS gap_us
    FROM (SELECT DISTINCT station, ts FROM ${parse_readings})
)
SELECT *, quantile_disc(gap_us, 0.5) OVER (PARTITION BY station) AS usual_gap_us
FROM gaps
QUALIFY gap_us > 5 * usual_gap_us
