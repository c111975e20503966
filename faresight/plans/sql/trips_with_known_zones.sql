-- Yellow trips whose pickup and dropoff zones both exist, with zone names.
SELECT y.tpep_pickup_datetime, y.PULocationID, p.Zone AS pickup_zone, y.DOLocationID, d.Zone AS dropoff_zone,
       y.total_amount
FROM yellow_trips y JOIN taxi_zones p ON y.PULocationID = p.LocationID
JOIN taxi_zones d ON y.DOLocationID = d.LocationID
