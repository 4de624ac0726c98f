SELECT batch_year, batch_month, direction, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, avg(trip_distance) AS avg_distance
FROM (SELECT *,
        CASE WHEN coalesce(pickup_service_zone = 'Airports', false) AND coalesce(dropoff_service_zone = 'Airports', false)
               THEN 'both'
             WHEN coalesce(pickup_service_zone = 'Airports', false) THEN 'from'
             WHEN coalesce(dropoff_service_zone = 'Airports', false) THEN 'to' END AS direction
      FROM star) t
WHERE direction IS NOT NULL GROUP BY ALL
