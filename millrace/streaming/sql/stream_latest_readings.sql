SELECT station, seq, ts, reading.temperature * 1.8 + 32 AS temperature, humidity, reading.temperature > 30 AS is_hot
FROM ${parse_readings} reading
WHERE isfinite(reading.temperature) AND isfinite(humidity)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, seq DESC) = 1
