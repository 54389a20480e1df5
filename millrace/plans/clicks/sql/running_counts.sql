SELECT seq, record_key,
    if(record_key IS NULL, NULL, row_number() OVER (PARTITION BY record_key ORDER BY seq)) AS user_count,
    row_number() OVER (ORDER BY seq) AS total_count
FROM click_log
WHERE record_value IS NOT NULL
