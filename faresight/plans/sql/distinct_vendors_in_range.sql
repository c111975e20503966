-- Distinct yellow vendors among dropoffs from 2024-03-01 to the first instant of 2024-03-15.
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'
