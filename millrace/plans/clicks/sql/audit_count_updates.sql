SELECT seq, record_key, record_value, CASE
    WHEN record_key IS NULL THEN 'no_key'
    WHEN NOT usable THEN 'bad_value'
    WHEN clicks < previous THEN 'fell'
    WHEN clicks = previous THEN 'repeated'
END AS finding, if(usable, previous, NULL) AS previous_count
FROM (SELECT *, lag(clicks) OVER (PARTITION BY record_key, usable ORDER BY seq) AS previous FROM ${typed_count_updates})
WHERE finding IS NOT NULL
