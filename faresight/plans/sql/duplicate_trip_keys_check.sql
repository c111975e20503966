-- Staged trip keys held by two or more rows.
WITH staged AS (
    SELECT TRY_CAST(trim(VendorID) AS INTEGER) AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
           TRY_CAST(trim(PULocationID) AS INTEGER) AS pickup_location_id, 'Green' AS service_type
    FROM green_trips WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, CAST(PULocationID AS INTEGER), 'Yellow'
    FROM yellow_trips WHERE VendorID IS NOT NULL
)
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) AS occurrences
FROM staged GROUP BY ALL HAVING count(*) > 1
