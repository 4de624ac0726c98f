WITH d AS (
  SELECT batch_year, batch_month, CAST(pickup_datetime AS DATE) AS pickup_date,
         sum(CAST(total_amount AS DECIMAL(18,2))) AS rev
  FROM silver GROUP BY 1, 2, 3
)
SELECT batch_year, batch_month, pickup_date, CAST(rev AS DOUBLE) AS day_revenue,
       CAST(sum(rev) OVER (PARTITION BY batch_year, batch_month ORDER BY pickup_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue
FROM d
