SELECT * FROM ${parse_readings} WHERE temperature > 30 AND NOT isnan(temperature)
