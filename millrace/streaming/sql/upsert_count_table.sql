SELECT record_key, clicks, seq AS last_seq
FROM ${typed_count_updates}
WHERE usable
QUALIFY seq = max(seq) OVER (PARTITION BY record_key) AND clicks IS NOT NULL
