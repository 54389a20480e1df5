SELECT *, make_timestamp(epoch_us(ts))::DATE AS event_date
FROM ${parse_readings}
WHERE temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
