-- Raw yellow trips and mean fare per payment description, largest first.
WITH named AS (
    SELECT coalesce(p.description, 'Unknown') AS payment_description, y.fare_amount
    FROM yellow_trips y LEFT JOIN payment_types p ON p.payment_type = y.payment_type
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, payment_description) AS INTEGER) AS rank,
       payment_description, count(*) AS trips,
       CAST(avg(CAST(fare_amount AS DECIMAL(18,3))) AS DOUBLE) AS avg_fare
FROM named GROUP BY payment_description
