SELECT seq, record_key, clean_text FROM ${message_verdicts}
