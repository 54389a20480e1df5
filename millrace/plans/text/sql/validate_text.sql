SELECT seq, record_key, clean_text, text_length, reason, reason IS NULL AS is_valid FROM ${message_verdicts}
