WITH matched AS (
    SELECT request_id, request.user_name, seq, epoch_us(click.ts) - epoch_us(request.ts) AS waited_us
    FROM ${distinct_requests} request
    ASOF LEFT JOIN (SELECT user_name, ts, min(seq) AS seq FROM ${user_clicks} GROUP BY ALL) click
        ON request.user_name = click.user_name AND request.ts <= click.ts
)
SELECT request_id, user_name, coalesce(waited_us <= 2000000, false) AS delivered,
    if(delivered, seq, NULL) AS click_seq, if(delivered, waited_us, NULL) AS delay_us
FROM matched
