-- Yellow rows breaking each business rule; a null value breaks no rule.
SELECT 'negative_fare' AS rule, count(*) FILTER (WHERE fare_amount < 0) AS violations FROM yellow_trips
UNION ALL SELECT 'payment_not_accepted', count(*) FILTER (WHERE payment_type NOT BETWEEN 1 AND 6) FROM yellow_trips
UNION ALL SELECT 'passenger_out_of_range', count(*) FILTER (WHERE passenger_count NOT BETWEEN 1 AND 6) FROM yellow_trips
UNION ALL SELECT 'flag_pattern', count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) FROM yellow_trips
UNION ALL SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM yellow_trips
