WITH reported AS (
  SELECT table_name, regexp_extract(file_name, '[^/]*$') AS source_file, count(*) AS attempts, sum(row_count)::BIGINT AS n
  FROM load_history
  WHERE table_name IN ('BRONZE.CITIBIKE_TRIPS_NY', 'BRONZE.CITIBIKE_TRIPS_JC', 'BRONZE.NOAA_RAW_YEAR') GROUP BY ALL
), found AS (
  SELECT 'BRONZE.CITIBIKE_TRIPS_NY' AS table_name, source_file, count(*) AS n FROM trips_ny GROUP BY ALL
  UNION ALL SELECT 'BRONZE.CITIBIKE_TRIPS_JC', source_file, count(*) FROM trips_jc GROUP BY ALL
  UNION ALL SELECT 'BRONZE.NOAA_RAW_YEAR', source_file, count(*) FROM weather_obs GROUP BY ALL
)
SELECT table_name, source_file, coalesce(attempts, 0) AS attempts, coalesce(r.n, 0) AS rows_reported,
  coalesce(f.n, 0) AS rows_found, coalesce(f.n, 0) - coalesce(r.n, 0) AS difference
FROM reported r FULL JOIN found f USING (table_name, source_file)
