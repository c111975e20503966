-- Age of the newest pickup per feed against 2025-01-02 00:00, graded at 24 and 48 hours.
WITH n AS (
    SELECT 'yellow_trips' AS table_name, max(tpep_pickup_datetime) AS newest FROM yellow_trips
    UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips
    UNION ALL SELECT 'fhv_trips', max(pickup_datetime) FROM fhv_trips
)
SELECT table_name, newest, (epoch_us(TIMESTAMP '2025-01-02 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2025-01-02 00:00:00') - epoch_us(newest)) / 3.6e9 <= 24 THEN 'pass'
            WHEN (epoch_us(TIMESTAMP '2025-01-02 00:00:00') - epoch_us(newest)) / 3.6e9 <= 48 THEN 'warn'
            ELSE 'error' END AS status
FROM n
