WITH g AS (
  SELECT pickup_locationId, pickup_datetime,
         CASE WHEN lag(pickup_datetime) OVER w IS NULL
                OR pickup_datetime - lag(pickup_datetime) OVER w >= INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS starts
  FROM first_silver
  WINDOW w AS (PARTITION BY pickup_locationId ORDER BY pickup_datetime)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY pickup_locationId ORDER BY pickup_datetime, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g
)
SELECT pickup_locationId, min(pickup_datetime) AS session_start,
       max(pickup_datetime) + INTERVAL 15 MINUTE AS session_end, count(*) AS trips
FROM s GROUP BY pickup_locationId, session_no
