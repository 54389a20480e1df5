WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, start, data[start + 1 : start + 100] AS content
    FROM (SELECT doc_id, data, unnest(range(n_bytes - 99)) AS start FROM texts)
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), gaps AS (
    -- What lies before each repeated window, and before the end of each text.
    SELECT doc_id, start AS gap_end, is_window, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM (SELECT doc_id, start, true AS is_window FROM repeated UNION ALL SELECT doc_id, n_bytes, false FROM texts)
    QUALIFY gap_start IS NULL OR gap_start < gap_end
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_end - coalesce(gap_start, 0)))::BIGINT AS n_removed,
       count(*) FILTER (is_window) AS n_spans,
       sha256(unhex(string_agg(hex(data[coalesce(gap_start, 0) + 1 : gap_end]), '' ORDER BY gap_end))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id, n_bytes
