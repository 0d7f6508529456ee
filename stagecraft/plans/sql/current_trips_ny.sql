SELECT t.*
FROM trips_ny t
WHERE t.load_ts = (SELECT max(u.load_ts) FROM trips_ny u WHERE u.source_file = t.source_file)
