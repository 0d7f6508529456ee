-- "now" is the newest load time in the history.
SELECT table_name, file_name, status, row_count, error_count, first_error_message, last_load_time
FROM load_history
WHERE table_name = 'BRONZE.CITIBIKE_TRIPS_JC'
  AND last_load_time >= (SELECT max(last_load_time) FROM load_history) - INTERVAL 7 DAY
  AND last_load_time <= (SELECT max(last_load_time) FROM load_history)
ORDER BY last_load_time DESC
