WITH printed AS (
    SELECT station, list_transform([temp_average, humidity_average], lambda mean: CASE
        WHEN isnan(mean) THEN 'NaN'
        ELSE if(round(mean, 9) < 0, '-', '')
            || if(isinf(mean), 'Infinity', round(abs(mean)::DECIMAL(38, 9), 1)::VARCHAR)
    END) AS means
    FROM ${station_averages}
)
SELECT station AS record_key,
    station || ' : Temperature moyenne = ' || means[1] || ' F , Humidite moyenne = ' || means[2] || ' %'
        AS record_value
FROM printed
