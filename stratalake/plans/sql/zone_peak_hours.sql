WITH c AS (SELECT pickup_locationId, pickup_hour, count(*) AS n FROM silver GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_locationId ORDER BY n DESC, pickup_hour) AS rn,
         sum(n) OVER (PARTITION BY pickup_locationId) AS zone_trips
  FROM c
)
SELECT pickup_locationId, pickup_hour AS peak_hour, n AS peak_trips, CAST(zone_trips AS BIGINT) AS zone_trips,
       n / zone_trips AS peak_share
FROM r WHERE rn = 1
