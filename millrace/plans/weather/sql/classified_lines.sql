WITH split AS (
    SELECT *, list_transform(
        string_split(regexp_replace(record_value, ',+$', ''), ','),
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS fields
    FROM weather_lines
), typed AS (
    SELECT *, list_transform(fields[2:3], lambda field: CASE
        WHEN regexp_full_match(field, '[+-]?NaN') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(field, '[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)') THEN
            if(field LIKE '-%', -1, 1) * coalesce(try_cast(trim(field, '+-dDfF') AS DOUBLE), 'Infinity'::DOUBLE)
        WHEN regexp_full_match(field, '(?i)[+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?\d+[df]?') THEN
            if(field LIKE '-%', -1, 1)
            * ('0x' || replace(regexp_extract(field, '(?i)x(.*)p', 1), '.', ''))::UBIGINT::DOUBLE
            * pow(2, regexp_extract(field, '(?i)p([+-]?\d+)', 1)::INT
                - 4 * length(regexp_extract(field, '(?i)\.(.*)p', 1)))
    END) AS numbers
    FROM split
)
SELECT seq, ts, record_key, record_value, fields[1] AS station, numbers[1] AS temperature, numbers[2] AS humidity,
    CASE
        WHEN regexp_full_match(coalesce(record_value, ''), '[\x00-\x20]*') THEN 'blank'
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN numbers[1] IS NULL OR numbers[2] IS NULL THEN 'bad_number'
    END AS reason
FROM typed
