WITH staged AS (
    SELECT name, stage,
           CASE stage
               WHEN 'tripdata' THEN CASE WHEN starts_with(name, 's3://trip-archive-src/') THEN substr(name, length('s3://trip-archive-src/') + 1) END
               WHEN 'landing' THEN CASE WHEN starts_with(name, 'landing_stage/') THEN substr(name, length('landing_stage/') + 1) END
               WHEN 'weather_year' THEN CASE WHEN starts_with(name, 's3://daily-weather-src/csv.gz/by_year/') THEN substr(name, length('s3://daily-weather-src/csv.gz/by_year/') + 1) END
               WHEN 'weather_station' THEN CASE WHEN starts_with(name, 's3://daily-weather-src/csv.gz/by_station/') THEN substr(name, length('s3://daily-weather-src/csv.gz/by_station/') + 1) END
           END AS path
    FROM stage_files
)
SELECT name,
       CASE WHEN stage = 'tripdata' AND regexp_full_match(path, '2024[0-9]{2}-citibike-tripdata\.zip|202[5-9][0-9]{2}-citibike-tripdata\.zip') THEN 'NY'
            WHEN stage = 'landing' AND regexp_full_match(path, '.*JC-202[4-9][0-9]{2}-citibike-tripdata\.csv\.gz') THEN 'JC'
            WHEN stage = 'weather_year' AND regexp_full_match(path, '.*202[4-6]\.csv\.gz') THEN 'WEATHER'
       END AS feed
FROM staged
