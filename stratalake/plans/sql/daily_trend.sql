WITH daily AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM silver GROUP BY 1
)
SELECT d.pickup_date, d.trips, d.revenue,
       (SELECT sum(e.trips) FROM daily e
        WHERE e.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) / 7.0 AS trips_7d_avg
FROM daily d
