SELECT 'citibike_trips_ny' AS tabla, count(*) AS filas FROM trips_ny
UNION ALL
SELECT 'citibike_trips_jc' AS tabla, count(*) AS filas FROM trips_jc
UNION ALL
SELECT 'NOAA_RAW_YEAR' AS tabla, count(*) AS filas FROM weather_obs
