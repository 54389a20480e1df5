-- Duplicate members, trailing text and unusual spellings of numbers are beyond this statement.
WITH parsed AS (
    SELECT *, try_cast(record_value AS JSON) AS body FROM reading_json
), typed AS (
    SELECT *, body ->> 'station' AS station,
        try_cast(coalesce(nullif(trim(body ->> 'temperature'), ''), '0') AS DOUBLE) AS temperature,
        try_cast(coalesce(nullif(trim(body ->> 'humidity'), ''), '0') AS DOUBLE) AS humidity
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN coalesce(record_value, '') = '' OR json_type(body) = 'NULL' THEN 'null'
        WHEN json_type(body) = 'OBJECT'
            AND list_has_all(
                ['station', 'temperature', 'humidity'],
                json_keys(body))
            AND coalesce(json_type(body, 'station'), '') NOT IN ('OBJECT', 'ARRAY')
            AND NOT regexp_matches(record_value, '": ?-?(NaN|Infinity)|, ?}$')
            AND list_count([temperature, humidity]) = 2 THEN 'ok'
        ELSE 'error'
    END AS status
    FROM typed
)
SELECT seq, status,
    if(status = 'ok', station, NULL) AS station,
    if(status = 'ok', temperature, NULL) AS temperature,
    if(status = 'ok', humidity, NULL) AS humidity
FROM judged
