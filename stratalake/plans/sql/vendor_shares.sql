SELECT batch_year, batch_month, vendor_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_year, batch_month) AS trip_share
FROM silver GROUP BY 1, 2, 3
