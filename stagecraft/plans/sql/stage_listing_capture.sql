SELECT name AS name_stage, CAST(size AS VARCHAR) AS size, md5 AS md5_, last_modified AS last_modify
FROM stage_files
WHERE (stage = 'weather_year'
       AND starts_with(name, 's3://daily-weather-src/csv.gz/by_year/')
       AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_year/') + 1),
                             '.*(2024|2025|2026).csv.gz'))
   OR (stage = 'weather_station'
       AND starts_with(name, 's3://daily-weather-src/csv.gz/by_station/')
       AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_station/') + 1),
                             '.*(USW00094728|USW00014734)\.csv\.gz'))
