-- Exact 90th percentile of for-hire trip seconds per year, month, pickup and dropoff zone.
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id, CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       quantile_cont(floor(epoch(dropOff_datetime)) - floor(epoch(pickup_datetime)), 0.9) AS p90_seconds
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND PUlocationID IN (SELECT LocationID FROM taxi_zones)
  AND DOlocationID IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3, 4
