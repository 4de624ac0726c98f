WITH c AS (
  SELECT pickup_borough, batch_year, batch_month, count(*) AS trips, batch_year * 12 + batch_month - 1 AS m
  FROM star GROUP BY 1, 2, 3
)
SELECT c.pickup_borough, c.batch_year, c.batch_month, c.trips, p.trips AS prev_trips,
       c.trips / p.trips - 1 AS growth
FROM c LEFT JOIN c p ON c.pickup_borough IS NOT DISTINCT FROM p.pickup_borough AND p.m = c.m - 1
