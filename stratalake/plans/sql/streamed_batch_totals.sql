SELECT batch_year, batch_month, count(DISTINCT file_id) AS files, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM first_silver GROUP BY 1, 2
