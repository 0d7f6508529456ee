WITH all_rows AS (
    SELECT 'citibike_trips_ny' AS tabla, source_file, load_ts FROM trips_ny
    UNION ALL
    SELECT 'citibike_trips_jc' AS tabla, source_file, load_ts FROM trips_jc
    UNION ALL
    SELECT 'NOAA_RAW_YEAR' AS tabla, source_file, load_ts FROM weather_obs
), per_load AS (
    SELECT tabla, source_file, load_ts, count(*) AS n FROM all_rows GROUP BY ALL
)
SELECT tabla, source_file, count(load_ts) AS loads, CAST(sum(n) AS BIGINT) AS total_rows,
       max(load_ts) AS latest_load_ts, CAST(arg_max(n, load_ts) AS BIGINT) AS latest_rows
FROM per_load
GROUP BY tabla, source_file
ORDER BY tabla, source_file
