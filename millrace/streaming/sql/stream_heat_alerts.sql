WITH fresh AS (
    SELECT *, temperature > 30 AS hot
    FROM ${parse_readings}
    WHERE isfinite(temperature)
    QUALIFY coalesce(
        ts > max(ts) OVER (PARTITION BY station ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
    )
)
SELECT seq, station, ts, temperature * 1.8 + 32 AS temperature, if(hot, 'raised', 'cleared') AS alert
FROM fresh
QUALIFY hot <> lag(hot, 1, false) OVER (PARTITION BY station ORDER BY seq)
