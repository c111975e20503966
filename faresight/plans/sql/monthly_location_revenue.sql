-- Revenue per pickup location id, month and service from every raw row.
WITH rows AS (
    SELECT TRY_CAST(trim(PULocationID) AS BIGINT) AS revenue_zone, lpep_pickup_datetime AS ts, 'green' AS service_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, passenger_count, trip_distance
    FROM green_trips
    UNION ALL
    SELECT PULocationID, tpep_pickup_datetime, 'yellow', fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance
    FROM yellow_trips
)
SELECT revenue_zone, CAST(date_trunc('month', ts) AS DATE) AS revenue_month, service_type,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(CAST(extra AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(CAST(mta_tax AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(CAST(tolls_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(CAST(improvement_surcharge AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_total_amount,
       CAST(sum(CAST(congestion_surcharge AS DECIMAL(18,3))) AS DOUBLE) AS revenue_monthly_congestion_surcharge,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,3))) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM rows GROUP BY 1, 2, 3
