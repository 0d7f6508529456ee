WITH t AS (
    SELECT 'NY' AS city, source_file, substr(source_file, 1, 6) AS file_month,
           CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(started_at AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ended_at AS TIMESTAMP) END AS e
    FROM trips_ny
    UNION ALL
    SELECT 'JC' AS city, source_file, substr(source_file, 4, 6) AS file_month,
           CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(started_at AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ended_at AS TIMESTAMP) END AS e
    FROM trips_jc
)
SELECT city, source_file, count(*) AS num_rows,
       count(*) FILTER (WHERE s IS NULL OR e IS NULL) AS bad_times,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL AND e < s) AS end_before_start,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL AND e > s + INTERVAL 24 HOUR) AS over_a_day,
       count(*) FILTER (WHERE s IS NOT NULL AND strftime(s, '%Y%m') <> file_month) AS outside_month
FROM t
GROUP BY city, source_file
