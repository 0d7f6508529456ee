-- Months from 202401 to the newest JC archive listed in the trip source stage.
WITH last_month AS (
    SELECT max(regexp_extract(name, 'JC-(\d{6})-', 1)) AS m
    FROM stage_files
    WHERE stage = 'tripdata' AND regexp_extract(name, 'JC-(\d{6})-', 1) <> ''
), months AS (
    SELECT strftime(d, '%Y%m') AS yyyymm
    FROM last_month,
         generate_series(DATE '2024-01-01', CAST(strptime(coalesce(m, '202401'), '%Y%m') AS DATE),
                         INTERVAL 1 MONTH) AS t(d)
), listed AS (
    SELECT substr(name, length('s3://trip-archive-src/') + 1) AS archive
    FROM stage_files
    WHERE stage = 'tripdata'
), candidates AS (
    SELECT yyyymm, 0 AS rank, 'JC-' || yyyymm || '-citibike-tripdata.csv.zip' AS archive FROM months
    UNION ALL
    SELECT yyyymm, 1 AS rank, 'JC-' || yyyymm || '-citibike-tripdata.zip' AS archive FROM months
), chosen AS (
    SELECT yyyymm, arg_min(c.archive, rank) AS archive
    FROM candidates c JOIN listed l ON c.archive = l.archive
    GROUP BY yyyymm
), firsts AS (
    SELECT archive, arg_min(member_name, position) AS member
    FROM zip_members
    WHERE lower(member_name) LIKE '%.csv' AND NOT starts_with(member_name, '__MACOSX')
    GROUP BY archive
), readable AS (
    -- An archive that was cut off lacks the record that ends its directory.
    SELECT name AS archive FROM source_archives WHERE contains(hex(content), '504B0506')
)
SELECT m.yyyymm, ch.archive,
       CASE WHEN r.archive IS NOT NULL AND f.member IS NOT NULL THEN f.member END AS member,
       CASE WHEN r.archive IS NOT NULL AND f.member IS NOT NULL THEN f.member || '.gz' END AS landed_name,
       CASE WHEN ch.archive IS NULL THEN 'UNAVAILABLE'
            WHEN f.member IS NULL THEN 'NO_CSV'
            WHEN r.archive IS NULL THEN 'FAILED'
            ELSE 'LANDED' END AS status
FROM months m
LEFT JOIN chosen ch ON m.yyyymm = ch.yyyymm
LEFT JOIN firsts f ON ch.archive = f.archive
LEFT JOIN readable r ON ch.archive = r.archive
ORDER BY m.yyyymm
