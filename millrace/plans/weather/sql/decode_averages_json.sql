-- Duplicate members, trailing text and unusual spellings of numbers are beyond this statement.
WITH parsed AS (
    SELECT *, try_cast(record_value AS JSON) AS body FROM average_updates
), typed AS (
    SELECT *, body ->> 'station' AS station,
        try_cast(coalesce(nullif(trim(body ->> 'tempSum'), ''), '0') AS DOUBLE) AS temp_sum,
        try_cast(trunc(try_cast(coalesce(nullif(trim(body ->> 'tempCount'), ''), '0') AS DECIMAL(38, 9))) AS BIGINT)
            AS temp_count,
        try_cast(coalesce(nullif(trim(body ->> 'tempAverage'), ''), '0') AS DOUBLE) AS temp_average,
        try_cast(coalesce(nullif(trim(body ->> 'humiditySum'), ''), '0') AS DOUBLE) AS humidity_sum,
        try_cast(trunc(try_cast(coalesce(nullif(trim(body ->> 'humidityCount'), ''), '0') AS DECIMAL(38, 9))) AS BIGINT)
            AS humidity_count,
        try_cast(coalesce(nullif(trim(body ->> 'humidityAverage'), ''), '0') AS DOUBLE) AS humidity_average
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN coalesce(record_value, '') = '' OR json_type(body) = 'NULL' THEN 'null'
        WHEN json_type(body) = 'OBJECT'
            AND list_has_all(
                ['station', 'tempSum', 'tempCount', 'tempAverage', 'humiditySum', 'humidityCount', 'humidityAverage'],
                json_keys(body))
            AND coalesce(json_type(body, 'station'), '') NOT IN ('OBJECT', 'ARRAY')
            AND NOT regexp_matches(record_value, '": ?-?(NaN|Infinity)|, ?}$')
            AND list_count([temp_sum, temp_count, temp_average, humidity_sum, humidity_count, humidity_average]) = 6
            THEN 'ok'
        ELSE 'error'
    END AS status
    FROM typed
)
SELECT seq, record_key, status,
    if(status = 'ok', station, NULL) AS station,
    if(status = 'ok', temp_sum, NULL) AS temp_sum,
    if(status = 'ok', temp_count, NULL) AS temp_count,
    if(status = 'ok', temp_average, NULL) AS temp_average,
    if(status = 'ok', humidity_sum, NULL) AS humidity_sum,
    if(status = 'ok', humidity_count, NULL) AS humidity_count,
    if(status = 'ok', humidity_average, NULL) AS humidity_average
FROM judged
