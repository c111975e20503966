-- Hourly revenue and rows per pickup zone for green and yellow, full outer joined.
WITH g AS (
    SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, TRY_CAST(trim(PULocationID) AS BIGINT) AS zone,
           CAST(sum(total_amount) AS DOUBLE) AS amount, count(*) AS n
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2024-01-01' GROUP BY 1, 2
), y AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
           CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS amount, count(*) AS n
    FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' GROUP BY 1, 2
)
SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone, g.amount AS green_amount,
       g.n AS green_number_records, y.amount AS yellow_amount, y.n AS yellow_number_records
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
