SELECT record_key AS station, record_value FROM ${format_averages}
