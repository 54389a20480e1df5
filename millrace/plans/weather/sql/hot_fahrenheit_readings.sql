SELECT * REPLACE (temperature * 1.8 + 32 AS temperature) FROM ${filter_hot}
