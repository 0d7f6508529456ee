-- over the silver tables
SELECT city, start_station_id, end_station_id, count(*) AS trips, count(*) FILTER (ended_at >= started_at) AS timed_trips,
  median(epoch_us(ended_at) - epoch_us(started_at)) FILTER (ended_at >= started_at) / 1e6 AS median_seconds
FROM silver_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
