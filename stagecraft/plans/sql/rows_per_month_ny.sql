SELECT substr(source_file, 1, 6) AS yyyymm, count(*) AS filas FROM trips_ny GROUP BY 1
