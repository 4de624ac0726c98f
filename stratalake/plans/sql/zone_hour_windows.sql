SELECT CAST(date_trunc('hour', pickup_datetime) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       pickup_locationId, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM first_silver GROUP BY 1, 2, 3
