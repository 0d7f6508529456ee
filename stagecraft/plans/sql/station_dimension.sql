-- over the silver tables
SELECT city, station_id,
  arg_max(name, (coalesce(moment, '0001-01-01'::TIMESTAMP), name)) FILTER (name IS NOT NULL) AS station_name,
  median(lat) AS lat, median(lng) AS lng, min(moment) AS first_used, max(moment) AS last_used, count(*) AS uses
FROM events GROUP BY ALL
