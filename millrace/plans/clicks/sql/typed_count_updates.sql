SELECT *, if(regexp_full_match(record_value, '[0-9]{1,18}'), try_cast(record_value AS BIGINT), NULL) AS clicks,
    record_key IS NOT NULL AND (record_value IS NULL OR clicks IS NOT NULL) AS usable
FROM count_updates
