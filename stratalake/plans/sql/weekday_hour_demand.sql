WITH cells AS (
  SELECT pickup_weekday, pickup_hour, count(*) AS trips, avg(trip_duration) AS avg_duration FROM silver GROUP BY ALL
), days AS (
  SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS pickup_weekday, count(*) AS n_days
  FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d FROM silver) t GROUP BY 1
)
SELECT c.pickup_weekday, c.pickup_hour, c.trips, c.avg_duration, c.trips / d.n_days AS avg_trips_per_day
FROM cells c JOIN days d USING (pickup_weekday)
