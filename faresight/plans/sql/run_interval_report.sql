-- Daily report of March 2024: deduplicated green and yellow trips per date, taxi type and payment name.
WITH rows AS (
    SELECT lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           TRY_CAST(trim(PULocationID) AS INTEGER) AS pu, TRY_CAST(trim(DOLocationID) AS INTEGER) AS do_,
           CAST(fare_amount AS DECIMAL(18,3)) AS fare, CAST(payment_type AS INTEGER) AS pid, 'green' AS taxi_type
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND lpep_pickup_datetime < TIMESTAMP '2024-04-01'
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
           CAST(fare_amount AS DECIMAL(18,3)), CAST(payment_type AS INTEGER), 'yellow'
    FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
), named AS (
    SELECT r.*, p.description AS payment_name FROM rows r LEFT JOIN payment_types p ON p.payment_type = r.pid
), deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pu, do_, fare
                                     ORDER BY taxi_type, pid NULLS LAST, payment_name NULLS LAST) AS rn
        FROM named) WHERE rn = 1
)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_name AS payment_type, count(*) AS trip_count,
       CAST(sum(fare) AS DOUBLE) AS total_fare, CAST(avg(fare) AS DOUBLE) AS avg_fare
FROM deduped GROUP BY ALL
