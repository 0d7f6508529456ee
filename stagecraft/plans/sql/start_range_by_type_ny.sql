SELECT min(started_at) AS min_start_raw, max(started_at) AS max_start_raw,
       rideable_type AS distinct_bike_types, member_casual AS distinct_user_types
FROM trips_ny
GROUP BY member_casual, rideable_type
