SELECT seq, record_key, record_value, reason FROM ${classified_lines} WHERE reason IS NOT NULL
