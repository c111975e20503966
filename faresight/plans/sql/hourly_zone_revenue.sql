-- Yellow revenue and rows per hour and pickup zone from 2024-01-01.
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
       CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS amount, count(*) AS number_records
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
GROUP BY 1, 2
