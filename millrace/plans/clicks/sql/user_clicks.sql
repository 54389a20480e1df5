SELECT seq, ts, make_timestamp(epoch_us(ts))::DATE AS event_date, record_key AS user_name, record_value
FROM click_log
WHERE record_key IS NOT NULL AND record_value IS NOT NULL
