SELECT metric, records
FROM (
    SELECT count(*) AS received, count(*) FILTER (clean_text IS DISTINCT FROM record_value) AS changed,
        count(*) FILTER (reason IS NULL) AS accepted, count(*) FILTER (reason = 'empty') AS "empty",
        count(*) FILTER (reason = 'too_long') AS too_long,
        count(*) FILTER (reason = 'forbidden:HACK') AS "forbidden:HACK",
        count(*) FILTER (reason = 'forbidden:SPAM') AS "forbidden:SPAM",
        count(*) FILTER (reason = 'forbidden:XXX') AS "forbidden:XXX"
    FROM ${message_verdicts}
) UNPIVOT (records FOR metric IN (COLUMNS(*)))
