SELECT name, size, md5, last_modified
FROM stage_files
WHERE stage = 'weather_station'
  AND starts_with(name, 's3://daily-weather-src/csv.gz/by_station/')
  AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_station/') + 1),
                        '.*(USW00094728|USW00014734)\.csv\.gz')
