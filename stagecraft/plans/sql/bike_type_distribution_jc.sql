SELECT rideable_type, count(*) AS n FROM trips_jc GROUP BY rideable_type ORDER BY n DESC
