WITH sums AS (
    SELECT station, if(count(*) = 2, 'both', any_value(side)) AS origin,
        sum(temp_sum) AS temp_sum, sum(temp_count)::BIGINT AS temp_count,
        sum(humidity_sum) AS humidity_sum, sum(humidity_count)::BIGINT AS humidity_count
    FROM (
        SELECT 'restored' AS side, * FROM ${restore_station_state}
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM ${station_averages}
    )
    GROUP BY station
)
SELECT station, origin, temp_sum, temp_count, if(temp_count = 0, 0, temp_sum / temp_count) AS temp_average,
    humidity_sum, humidity_count, if(humidity_count = 0, 0, humidity_sum / humidity_count) AS humidity_average
FROM sums
