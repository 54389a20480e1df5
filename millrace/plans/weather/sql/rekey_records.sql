SELECT *, station AS record_key FROM ${hot_fahrenheit_readings}
