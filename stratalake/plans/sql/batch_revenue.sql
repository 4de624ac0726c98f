SELECT batch_year, batch_month, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS tips,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(trip_duration) AS avg_duration
FROM silver GROUP BY ALL
