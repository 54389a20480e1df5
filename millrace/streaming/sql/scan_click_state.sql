SELECT * FROM ${count_by_key}
