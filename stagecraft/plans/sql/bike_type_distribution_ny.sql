SELECT rideable_type, count(*) AS n FROM trips_ny GROUP BY rideable_type ORDER BY n DESC
