-- Earliest pickup, latest dropoff and rows per monthly yellow file.
SELECT source_file, min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_dropoff_datetime) AS latest_dropoff,
       count(*) AS n_rows
FROM yellow_trips GROUP BY source_file
