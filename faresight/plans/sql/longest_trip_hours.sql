-- Longest yellow trip in hours, one decimal place.
SELECT CAST(round(CAST(max(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) AS DECIMAL(20,0)) / 3600, 1) AS DOUBLE) AS longest_hours
FROM yellow_trips
