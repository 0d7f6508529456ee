SELECT station_id, min(observation_date) AS min_date, max(observation_date) AS max_date,
       round(count(DISTINCT observation_date) / 365, 1) AS num_years
FROM weather_obs
WHERE station_id IN ('USW00094728', 'USW00094789', 'USW00014734')
GROUP BY station_id
