-- Yellow trips, zero-fare trips and total fare of 2024.
SELECT count(*) AS trips, count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(18,3))), 2) AS DOUBLE) AS total_fare
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
