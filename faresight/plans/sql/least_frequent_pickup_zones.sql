-- The five zones with the fewest yellow pickups.
SELECT CAST(row_number() OVER (ORDER BY trips, LocationID) AS INTEGER) AS rank, LocationID, Zone, trips FROM (
    SELECT z.LocationID, z.Zone, count(*) AS trips
    FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
    GROUP BY z.LocationID, z.Zone)
ORDER BY trips, LocationID LIMIT 5
