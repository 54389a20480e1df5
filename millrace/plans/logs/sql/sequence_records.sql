SELECT *, row_number() OVER (PARTITION BY topic ORDER BY ts, shard, log_offset) - 1 AS seq
FROM (SELECT DISTINCT topic, shard, log_offset, ts FROM log_archive)
