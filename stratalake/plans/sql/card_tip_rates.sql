SELECT pickup_borough, count(*) AS card_trips,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS tip_rate
FROM star WHERE payment_type = 1 GROUP BY 1
