-- Rank and dense rank of total amount within each pickup location (row numbers are open among ties).
SELECT PULocationID, tpep_pickup_datetime, total_amount,
       CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense_rnk
FROM yellow_trips WINDOW w AS (PARTITION BY PULocationID ORDER BY total_amount DESC NULLS LAST)
