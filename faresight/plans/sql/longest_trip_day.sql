-- Pickup date and distance of the longest green trip below 100.
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1
