-- Every distinct message or term with its cleaned form. DuckDB upper-cases one letter to one,
-- so the letters that become several are listed.
WITH raw AS (
    SELECT coalesce(record_value, '') AS original FROM text_input
    UNION
    SELECT coalesce(term, '') FROM blocked_terms
), stripped AS (
    SELECT original, regexp_replace(original, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM raw
)
SELECT original, upper(array_to_string([
    coalesce(MAP {
        'ß': 'SS', 'ŉ': 'ʼN', 'ǰ': 'J̌', 'ΐ': 'Ϊ́', 'ΰ': 'Ϋ́', 'և': 'ԵՒ',
        'ﬀ': 'FF', 'ﬁ': 'FI', 'ﬂ': 'FL', 'ﬃ': 'FFI', 'ﬄ': 'FFL', 'ﬅ': 'ST', 'ﬆ': 'ST'
    }[letter], letter)
    FOR letter IN string_split(regexp_replace(text, '[ \x09-\x0D]+', ' ', 'g'), '')
], '')) AS clean_text
FROM stripped
