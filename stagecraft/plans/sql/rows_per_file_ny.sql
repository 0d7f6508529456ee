SELECT source_file, count(*) AS num_rows FROM trips_ny GROUP BY source_file ORDER BY source_file
