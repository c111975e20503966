-- Keyed monthly loads in file-name order: a row is kept when its fingerprint
-- occurs in no earlier file; copies inside one file are all kept.
WITH keyed AS (
    SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '')
               || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
               || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
               || coalesce(CAST(PULocationID AS VARCHAR), '')
               || coalesce(CAST(DOLocationID AS VARCHAR), '')) AS unique_row_id,
           source_file AS filename, * EXCLUDE (source_file)
    FROM yellow_trips
)
SELECT * EXCLUDE (first_file) FROM (
    SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM keyed)
WHERE filename = first_file
