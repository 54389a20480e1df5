SELECT * FROM ${station_averages}
