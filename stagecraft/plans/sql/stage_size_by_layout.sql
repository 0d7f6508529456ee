WITH capture AS (
    SELECT name AS name_stage, CAST(size AS VARCHAR) AS size
    FROM stage_files
    WHERE (stage = 'weather_year'
           AND starts_with(name, 's3://daily-weather-src/csv.gz/by_year/')
           AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_year/') + 1),
                                 '.*(2024|2025|2026).csv.gz'))
       OR (stage = 'weather_station'
           AND starts_with(name, 's3://daily-weather-src/csv.gz/by_station/')
           AND regexp_full_match(substr(name, length('s3://daily-weather-src/csv.gz/by_station/') + 1),
                                 '.*(USW00094728|USW00014734)\.csv\.gz'))
)
SELECT CASE WHEN contains(name_stage, 'by_year') THEN 'BY_YEAR'
            WHEN contains(name_stage, 'by_station') THEN 'BY_STATION' END AS stage,
       CAST(round(sum(CAST(size AS BIGINT))) AS BIGINT) AS total_mb
FROM capture
GROUP BY 1
ORDER BY total_mb DESC
