-- Yellow trips of November 2024 per distance band, all bands present.
WITH m AS (
    SELECT trip_distance FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
      AND tpep_dropoff_datetime < TIMESTAMP '2024-12-01'
), bands(band, lo, hi) AS (
    VALUES ('up_to_1', NULL, 1.0), ('1_to_3', 1.0, 3.0), ('3_to_7', 3.0, 7.0), ('7_to_10', 7.0, 10.0),
           ('over_10', 10.0, NULL)
)
SELECT b.band, count(m.trip_distance) AS trips
FROM bands b LEFT JOIN m ON (b.lo IS NULL OR m.trip_distance > b.lo) AND (b.hi IS NULL OR m.trip_distance <= b.hi)
GROUP BY b.band
