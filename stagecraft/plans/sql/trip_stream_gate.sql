-- A consumer that has read nothing: any row is pending.
SELECT (SELECT count(*) FROM trips_ny) > 0 AS ny_has_data,
       (SELECT count(*) FROM trips_jc) > 0 AS jc_has_data,
       (SELECT count(*) FROM trips_ny) > 0 OR (SELECT count(*) FROM trips_jc) > 0 AS gate_open
