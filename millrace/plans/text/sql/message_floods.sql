SELECT record_key AS sender, make_timestamp(epoch_us(ts))::DATE AS event_date, clean_text,
    count(DISTINCT ts) AS posts, min(ts) AS first_ts, max(ts) AS last_ts, bool_and(reason IS NULL) AS is_valid
FROM ${message_verdicts}
WHERE record_key IS NOT NULL AND clean_text <> ''
GROUP BY sender, event_date, clean_text
HAVING posts >= 5
