WITH numbered AS (
    SELECT record_key, reason, row_number() OVER (PARTITION BY record_key ORDER BY seq) AS place
    FROM ${message_verdicts}
    WHERE record_key IS NOT NULL
), runs AS (
    SELECT *, place - max(if(reason IS NULL, place, 0)) OVER (PARTITION BY record_key ORDER BY place) AS run
    FROM numbered
)
SELECT record_key AS sender, count(*) AS messages,
    count(*) FILTER (reason = 'empty') AS empty_messages,
    count(*) FILTER (reason = 'too_long') AS long_messages,
    count(*) FILTER (reason LIKE 'forbidden:%') AS forbidden_messages,
    count(reason) / count(*) AS rejected_share, max(run) AS longest_rejected_run
FROM runs
GROUP BY sender
