SELECT substr(source_file, 4, 6) AS yyyymm, count(*) AS filas FROM trips_jc GROUP BY 1
