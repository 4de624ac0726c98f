SELECT s.batch_year, s.batch_month, count(*) AS trips,
       count(*) FILTER (WHERE pl.locationId IS NULL OR pl.borough IN ('Unknown', 'N/A')) AS unknown_pickup,
       count(*) FILTER (WHERE dl.locationId IS NULL OR dl.borough IN ('Unknown', 'N/A')) AS unknown_dropoff,
       count(*) FILTER (WHERE pl.locationId IS NULL OR pl.borough IN ('Unknown', 'N/A')
                           OR dl.locationId IS NULL OR dl.borough IN ('Unknown', 'N/A')) AS unknown_any
FROM silver s
LEFT JOIN dim_location pl ON s.pickup_locationId = pl.locationId
LEFT JOIN dim_location dl ON s.dropoff_locationId = dl.locationId
GROUP BY 1, 2
