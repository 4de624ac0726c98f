SELECT pickup_borough, weekday_name, payment_name, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS tips
FROM star GROUP BY ALL
