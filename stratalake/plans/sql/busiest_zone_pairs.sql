SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_locationId, dropoff_locationId) AS INTEGER) AS rank,
       pickup_locationId, dropoff_locationId, trips, avg_duration, avg_fare
FROM (SELECT pickup_locationId, dropoff_locationId, count(*) AS trips, avg(trip_duration) AS avg_duration,
             avg(fare_amount) AS avg_fare
      FROM silver GROUP BY 1, 2) p
ORDER BY trips DESC, pickup_locationId, dropoff_locationId
LIMIT 20
