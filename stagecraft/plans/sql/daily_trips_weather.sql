-- over the silver tables
SELECT city, trip_date, trips, member_trips, casual_trips,
  p.data_value / 10 AS prcp_mm, s.data_value::DOUBLE AS snow_mm, x.data_value / 10 AS tmax_c, n.data_value / 10 AS tmin_c
FROM (
  SELECT city, started_at::DATE AS trip_date, if(city = 'NY', 'USW00094728', 'USW00014734') AS station, count(*) AS trips,
    count(*) FILTER (member_casual = 'member') AS member_trips, count(*) FILTER (member_casual = 'casual') AS casual_trips
  FROM silver_trips WHERE started_at IS NOT NULL GROUP BY ALL
)
LEFT JOIN silver_weather p ON p.observation_date = trip_date AND p.element = 'PRCP' AND p.station_id = station
LEFT JOIN silver_weather s ON s.observation_date = trip_date AND s.element = 'SNOW' AND s.station_id = station
LEFT JOIN silver_weather x ON x.observation_date = trip_date AND x.element = 'TMAX' AND x.station_id = station
LEFT JOIN silver_weather n ON n.observation_date = trip_date AND n.element = 'TMIN' AND n.station_id = station
