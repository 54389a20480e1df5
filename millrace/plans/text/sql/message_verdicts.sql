SELECT seq, ts, record_key, record_value, clean_text,
    length(regexp_replace(clean_text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS text_length,
    CASE
        WHEN clean_text = '' THEN 'empty'
        WHEN text_length > 100 THEN 'too_long'
        WHEN contains(clean_text, 'HACK') THEN 'forbidden:HACK'
        WHEN contains(clean_text, 'SPAM') THEN 'forbidden:SPAM'
        WHEN contains(clean_text, 'XXX') THEN 'forbidden:XXX'
    END AS reason
FROM text_input JOIN ${cleaned_values} ON original = coalesce(record_value, '')
