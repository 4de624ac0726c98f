SELECT batch_year, batch_month, pickup_year, pickup_month, count(*) AS trips
FROM silver WHERE pickup_year <> batch_year OR pickup_month <> batch_month GROUP BY ALL
