SELECT topic, shard, lag(log_offset) OVER in_order + 1 AS first_missing, log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing, lag(ts) OVER in_order AS ts_before, ts AS ts_after
FROM (SELECT DISTINCT topic, shard, log_offset, ts FROM log_archive)
WINDOW in_order AS (PARTITION BY topic, shard ORDER BY log_offset)
QUALIFY missing > 0
