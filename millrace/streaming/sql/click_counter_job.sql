SELECT * FROM ${click_counts}
