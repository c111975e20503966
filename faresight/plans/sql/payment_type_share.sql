-- Yellow rows per payment type and their percentage of all rows.
SELECT payment_type, count(*) AS trips,
       CAST(round(CAST(count(*) AS DECIMAL(38,6)) * 100 / CAST(sum(count(*)) OVER () AS DECIMAL(38,6)), 2) AS DOUBLE) AS pct
FROM yellow_trips GROUP BY payment_type
