SELECT name, size, md5, last_modified
FROM stage_files
WHERE stage = 'weather_year'
  AND starts_with(name, 's3://daily-weather-src/csv.gz/by_year/')
  AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_year/') + 1),
                        '.*(2024|2025|2026).csv.gz')
