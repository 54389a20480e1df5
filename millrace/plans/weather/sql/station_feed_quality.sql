WITH classed AS (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN NOT (isfinite(temperature) AND isfinite(humidity)) THEN 'non_finite'
        WHEN temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 THEN 'good'
        ELSE 'out_of_range'
    END AS class
    FROM ${classified_lines}
    WHERE reason IS DISTINCT FROM 'blank'
)
SELECT station, count(*) AS line_count, count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'non_finite') AS non_finite, count(*) FILTER (class = 'out_of_range') AS out_of_range,
    count(*) FILTER (class = 'good') AS good, count(*) - count(DISTINCT (ts, record_key, record_value)) AS resends,
    good / line_count AS good_share
FROM classed
GROUP BY station
HAVING rejected < line_count
