-- over the silver tables
SELECT city, station_id, date_trunc('hour', moment)::TIMESTAMP AS hour,
  count(*) FILTER (change = -1) AS departures, count(*) FILTER (change = 1) AS arrivals, sum(change)::BIGINT AS net
FROM events WHERE moment IS NOT NULL GROUP BY ALL
