SELECT pickup_hour, count(*) AS trips, sum(trip_distance) / (sum(trip_duration) / 60.0) AS mph,
       median(trip_duration) AS median_minutes
FROM silver GROUP BY 1
