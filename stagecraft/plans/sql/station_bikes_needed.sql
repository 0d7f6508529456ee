-- over the silver tables
SELECT city, station_id, day, greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (
  SELECT *, sum(change) OVER (PARTITION BY city, station_id, day ORDER BY moment) AS balance
  FROM (SELECT city, station_id, moment::DATE AS day, moment, sum(change) AS change FROM events WHERE moment IS NOT NULL GROUP BY ALL)
) GROUP BY ALL
