SELECT seq, record_key, CASE
    WHEN status = 'null' THEN NULL
    WHEN status = 'error' THEN 'undecodable'
    WHEN coalesce(record_key <> station, true) THEN 'key_mismatch'
    WHEN temp_count <> humidity_count OR temp_count < 1 THEN 'bad_counts'
    WHEN NOT (isfinite(temp_sum) AND isfinite(temp_average) AND isfinite(humidity_sum) AND isfinite(humidity_average))
        THEN 'non_finite'
    WHEN abs(temp_average - temp_sum / temp_count) > 1e-6
        OR abs(humidity_average - humidity_sum / humidity_count) > 1e-6 THEN 'wrong_average'
    WHEN lag(temp_count) OVER (PARTITION BY record_key, status = 'error' ORDER BY seq) >= temp_count THEN 'not_rising'
END AS finding
FROM ${decode_averages_json}
QUALIFY finding IS NOT NULL
