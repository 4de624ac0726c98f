WITH z AS (
  SELECT pickup_locationId, any_value(pickup_borough) AS pickup_borough, any_value(pickup_zone) AS pickup_zone,
         count(*) AS trips, sum(CAST(total_amount AS DECIMAL(18,2))) AS rev
  FROM star GROUP BY 1
)
SELECT pickup_borough, pickup_locationId, pickup_zone, trips, CAST(rev AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY pickup_borough ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY pickup_borough) AS DOUBLE) AS share
FROM z
