SELECT * FROM weather_obs WHERE left(observation_date, 4) BETWEEN '2024' AND '2026'
