SELECT seq, if(passes, 'text-clean', 'text-dead-letter') AS topic, record_key,
    if(passes, clean_text, 'Message rejeté') AS record_value, passes AND reason IS NOT NULL AS redriven
FROM (
    SELECT *, text_length BETWEEN 1 AND 200 AND NOT regexp_matches(clean_text, 'HACK|SPAM|XXX') AS passes
    FROM ${message_verdicts}
)
