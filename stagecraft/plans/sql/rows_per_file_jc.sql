SELECT source_file, count(*) AS num_rows FROM trips_jc GROUP BY source_file ORDER BY source_file
