-- Trips per dispatching base number with its short id.
SELECT dispatching_base_num,
       CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END || printf('%03x', n) AS base_id,
       trips
FROM (SELECT dispatching_base_num, TRY_CAST(substr(trim(dispatching_base_num), 2) AS BIGINT) AS n, count(*) AS trips
      FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY dispatching_base_num)
