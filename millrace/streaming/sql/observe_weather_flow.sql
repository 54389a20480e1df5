SELECT metric, records
FROM (
    SELECT count(*) AS received, count(*) FILTER (reason = 'blank') AS blank,
        count(*) FILTER (reason = 'field_count') AS field_count, count(*) FILTER (reason = 'bad_number') AS bad_number,
        count(*) FILTER (reason IS NULL) AS parsed,
        count(*) FILTER (reason IS NULL AND temperature > 30 AND NOT isnan(temperature)) AS kept,
        parsed - kept AS filtered
    FROM ${classified_lines}
) UNPIVOT (records FOR metric IN (COLUMNS(*)))
