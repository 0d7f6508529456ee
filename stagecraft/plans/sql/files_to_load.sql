WITH staged AS (
    SELECT name, stage, md5,
           CASE stage
               WHEN 'tripdata' THEN CASE WHEN starts_with(name, 's3://trip-archive-src/') THEN substr(name, length('s3://trip-archive-src/') + 1) END
               WHEN 'landing' THEN CASE WHEN starts_with(name, 'landing_stage/') THEN substr(name, length('landing_stage/') + 1) END
               WHEN 'weather_year' THEN CASE WHEN starts_with(name, 's3://daily-weather-src/csv.gz/by_year/') THEN substr(name, length('s3://daily-weather-src/csv.gz/by_year/') + 1) END
           END AS path
    FROM stage_files
), selected AS (
    SELECT CASE WHEN stage = 'tripdata' AND regexp_full_match(path, '2024[0-9]{2}-citibike-tripdata\.zip|202[5-9][0-9]{2}-citibike-tripdata\.zip') THEN 'BRONZE.CITIBIKE_TRIPS_NY'
                WHEN stage = 'landing' AND regexp_full_match(path, '.*JC-202[4-9][0-9]{2}-citibike-tripdata\.csv\.gz') THEN 'BRONZE.CITIBIKE_TRIPS_JC'
                WHEN stage = 'weather_year' AND regexp_full_match(path, '.*202[4-6]\.csv\.gz') THEN 'BRONZE.NOAA_RAW_YEAR'
           END AS table_name,
           path AS file_name, md5
    FROM staged
)
SELECT s.table_name, s.file_name, s.md5,
       CASE WHEN EXISTS (SELECT 1 FROM load_history h
                         WHERE h.table_name = s.table_name AND h.file_name = s.file_name)
            THEN 'CHANGED' ELSE 'NEW' END AS reason
FROM selected s
WHERE s.table_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.table_name = s.table_name AND h.file_name = s.file_name AND h.md5 = s.md5)
