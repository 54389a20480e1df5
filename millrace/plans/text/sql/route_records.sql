SELECT seq, if(reason IS NULL, 'text-clean', 'text-dead-letter') AS topic, record_key,
    if(reason IS NULL, clean_text, 'Message rejeté') AS record_value
FROM ${message_verdicts}
