WITH t AS (
  SELECT pickup_locationId, CAST(pickup_datetime AS DATE) AS pickup_date, epoch_us(pickup_datetime) AS us FROM silver
), g AS (
  SELECT *, us - lag(us) OVER (PARTITION BY pickup_locationId, pickup_date ORDER BY us) AS gap FROM t
)
SELECT pickup_locationId, pickup_date, count(*) AS pickups, max(gap) / 60000000.0 AS max_gap_minutes
FROM g GROUP BY 1, 2 HAVING count(*) >= 2
