-- Monthly revenue per pickup zone, month and service, from the raw feeds:
-- staging, union, deduplication to the earliest dropoff per
-- (vendor, pickup time, pickup location, service), zone lookup, aggregate.
WITH staged AS (
    SELECT TRY_CAST(trim(VendorID) AS INTEGER) AS vendor_id,
           TRY_CAST(trim(PULocationID) AS INTEGER) AS pickup_location_id,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
           'Green' AS service_type
    FROM green_trips WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), CAST(PULocationID AS INTEGER),
           tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS INTEGER),
           CAST(trip_distance AS DECIMAL(18,3)),
           CAST(fare_amount AS DECIMAL(18,3)), CAST(extra AS DECIMAL(18,3)), CAST(mta_tax AS DECIMAL(18,3)),
           CAST(tip_amount AS DECIMAL(18,3)), CAST(tolls_amount AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),
           CAST(improvement_surcharge AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)),
           'Yellow'
    FROM yellow_trips WHERE VendorID IS NOT NULL
), deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                                     ORDER BY dropoff_datetime) AS rn
        FROM staged) WHERE rn = 1
), fact AS (
    SELECT d.*, z.Zone AS pickup_zone FROM deduped d LEFT JOIN taxi_zones z ON z.LocationID = d.pickup_location_id
)
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(extra) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM fact
GROUP BY 1, 2, 3
