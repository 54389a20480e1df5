SELECT record_key AS station, seq AS last_seq,
    temp_sum, temp_count, temp_average, humidity_sum, humidity_count, humidity_average
FROM ${decode_averages_json}
WHERE status <> 'error' AND record_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY record_key) AND status = 'ok'
