-- Dropoff zone of the largest tip from pickup location 132 in October 2024.
SELECT t.DOLocationID, z.Zone AS dropoff_zone, t.tip_amount
FROM (SELECT DOLocationID, tip_amount FROM yellow_trips
      WHERE PULocationID = 132 AND tpep_pickup_datetime >= TIMESTAMP '2024-10-01'
        AND tpep_pickup_datetime < TIMESTAMP '2024-11-01'
      ORDER BY tip_amount DESC NULLS LAST, DOLocationID ASC LIMIT 1) t
LEFT JOIN taxi_zones z ON z.LocationID = t.DOLocationID
