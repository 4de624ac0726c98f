SELECT batch_year, batch_month, CAST(least(5 * floor(trip_duration / 5), 120) AS INTEGER) AS bucket_start,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY batch_year, batch_month) AS share
FROM silver GROUP BY 1, 2, 3
