SELECT CAST(row_number() OVER (ORDER BY z.trips DESC, z.pickup_locationId) AS INTEGER) AS rank,
       z.pickup_locationId, l.borough, l.zone, z.trips, z.revenue
FROM (SELECT pickup_locationId, count(*) AS trips,
             CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM silver GROUP BY 1) z
LEFT JOIN dim_location l ON z.pickup_locationId = l.locationId
ORDER BY z.trips DESC, z.pickup_locationId
LIMIT 10
