WITH lives AS (
    SELECT *, count(*) FILTER (clicks IS NULL) OVER (PARTITION BY record_key ORDER BY seq) AS life
    FROM ${typed_count_updates}
    WHERE usable
), marked AS (
    SELECT *, max(clicks) OVER (
        PARTITION BY record_key, life ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM lives
    WHERE clicks IS NOT NULL
)
SELECT record_key, make_timestamp(epoch_us(ts))::DATE AS event_date, count(*) AS updates,
    sum(greatest(clicks - coalesce(mark, 0), 0))::BIGINT AS increase
FROM marked
GROUP BY record_key, event_date
