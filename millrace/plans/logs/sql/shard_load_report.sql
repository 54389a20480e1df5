WITH once AS (
    SELECT *, count(*) OVER (PARTITION BY topic, shard, key_bytes) AS key_records,
        count(DISTINCT shard) OVER (PARTITION BY topic, key_bytes) AS key_shards
    FROM (SELECT DISTINCT * FROM log_archive)
)
SELECT topic, shard, count(*) AS records, count(*) - count(key_bytes) AS keyless,
    sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0))::BIGINT AS payload_bytes,
    count(DISTINCT key_bytes) AS distinct_keys, max(if(key_bytes IS NULL, 0, key_records)) AS top_key_records,
    count(DISTINCT key_bytes) FILTER (key_shards > 1) AS split_keys,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM once
GROUP BY topic, shard
