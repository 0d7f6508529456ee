SELECT * FROM weather_obs WHERE station_id IN ('USW00094728', 'USW00094789', 'USW00014734')
