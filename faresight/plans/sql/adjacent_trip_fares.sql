-- Previous and next total amount in the global pickup order.
SELECT tpep_pickup_datetime, PULocationID, total_amount,
       lag(total_amount) OVER w AS prev_total, lead(total_amount) OVER w AS next_total
FROM yellow_trips
WINDOW w AS (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount)
