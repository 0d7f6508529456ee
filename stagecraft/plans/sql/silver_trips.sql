-- over the silver tables
SELECT * FROM silver_trips
