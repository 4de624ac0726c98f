SELECT CASE grouping(pickup_borough, pickup_locationId) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END
         AS level,
       pickup_borough, pickup_locationId, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM star GROUP BY ROLLUP (pickup_borough, pickup_locationId)
