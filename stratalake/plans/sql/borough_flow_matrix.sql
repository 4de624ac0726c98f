SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM star GROUP BY 1, 2
