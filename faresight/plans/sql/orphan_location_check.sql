-- Yellow location ids without a zone, per column, with their rows.
SELECT 'PULocationID' AS column_name, PULocationID AS location_id, count(*) AS rows FROM yellow_trips
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY PULocationID
UNION ALL
SELECT 'DOLocationID', DOLocationID, count(*) FROM yellow_trips
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY DOLocationID
