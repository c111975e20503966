-- Rows per service and pickup month across the three raw feeds.
SELECT 'green' AS service, CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips
FROM green_trips GROUP BY 2
UNION ALL
SELECT 'yellow', CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), count(*) FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'fhv', CAST(date_trunc('month', pickup_datetime) AS DATE), count(*) FROM fhv_trips GROUP BY 2
