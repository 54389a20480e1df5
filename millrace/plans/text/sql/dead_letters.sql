SELECT seq, record_key, record_value FROM ${route_records} WHERE topic = 'text-dead-letter'
