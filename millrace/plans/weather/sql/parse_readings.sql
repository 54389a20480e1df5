SELECT seq, ts, station, temperature, humidity FROM ${classified_lines} WHERE reason IS NULL
