-- Backfill of the 2024-01 to 2024-06 yellow files under the keyed monthly load rules.
WITH keyed AS (
    SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '')
               || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
               || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
               || coalesce(CAST(PULocationID AS VARCHAR), '')
               || coalesce(CAST(DOLocationID AS VARCHAR), '')) AS unique_row_id,
           source_file AS filename, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
           DOLocationID, fare_amount, total_amount
    FROM yellow_trips
    WHERE regexp_extract(source_file, '(\d{4}-\d{2})', 1) BETWEEN '2024-01' AND '2024-06'
)
SELECT * EXCLUDE (first_file) FROM (
    SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM keyed)
WHERE filename = first_file
