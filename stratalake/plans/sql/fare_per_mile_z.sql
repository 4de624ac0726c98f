WITH f AS (SELECT *, fare_amount / trip_distance AS fare_per_mile FROM silver),
st AS (
  SELECT pickup_locationId, avg(fare_per_mile) AS zone_mean, stddev_pop(fare_per_mile) AS zone_std, count(*) AS n
  FROM f GROUP BY 1
)
SELECT f.trip_id, f.pickup_locationId, f.pickup_datetime, f.fare_amount, f.trip_distance, f.fare_per_mile,
       st.zone_mean, st.zone_std, (f.fare_per_mile - st.zone_mean) / st.zone_std AS z
FROM f JOIN st USING (pickup_locationId)
WHERE st.n > 1 AND st.zone_std > 0 AND (f.fare_per_mile - st.zone_mean) / st.zone_std > 3
