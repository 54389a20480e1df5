WITH lateness AS (
    SELECT log_name, max(epoch_us(ts)) OVER (PARTITION BY log_name ORDER BY seq) - epoch_us(ts) AS late_us
    FROM (
        SELECT 'text_input' AS log_name, seq, ts FROM text_input
        UNION ALL SELECT 'weather_lines', seq, ts FROM weather_lines
        UNION ALL SELECT 'click_log', seq, ts FROM click_log
    )
)
SELECT log_name, CASE
    WHEN late_us = 0 THEN 'on_time'
    WHEN late_us <= 60000000 THEN 'minute'
    WHEN late_us <= 3600000000 THEN 'hour'
    WHEN late_us <= 86400000000 THEN 'day'
    ELSE 'longer'
END AS band, count(*) AS records, max(late_us) AS max_late_us
FROM lateness
GROUP BY log_name, band
