SELECT t.*
FROM weather_obs t
WHERE t.load_ts = (SELECT max(u.load_ts) FROM weather_obs u WHERE u.source_file = t.source_file)
