-- Yellow rows whose fare ranks exactly second (with gaps) within their pickup location.
SELECT PULocationID, tpep_pickup_datetime, fare_amount FROM (
    SELECT PULocationID, tpep_pickup_datetime, fare_amount,
           rank() OVER (PARTITION BY PULocationID ORDER BY fare_amount DESC) AS r
    FROM yellow_trips WHERE fare_amount IS NOT NULL)
WHERE r = 2
