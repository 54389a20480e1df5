SELECT make_timestamp(epoch_us(ts))::DATE AS event_date, coalesce(reason, 'valid') AS outcome,
    count(*) AS messages, count(DISTINCT record_key) AS senders,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM ${message_verdicts}
GROUP BY event_date, outcome
