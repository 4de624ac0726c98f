SELECT batch_year, batch_month, 'VendorID' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE VendorID IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'lpep_pickup_datetime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'lpep_dropoff_datetime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'store_and_fwd_flag' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'RatecodeID' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE RatecodeID IS NULL) AS nulls, count(*) FILTER (WHERE isnan(RatecodeID)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'PULocationID' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE PULocationID IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'DOLocationID' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DOLocationID IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'passenger_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS nulls, count(*) FILTER (WHERE isnan(passenger_count)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'trip_distance' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE trip_distance IS NULL) AS nulls, count(*) FILTER (WHERE isnan(trip_distance)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'fare_amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE fare_amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(fare_amount)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'extra' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE extra IS NULL) AS nulls, count(*) FILTER (WHERE isnan(extra)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'mta_tax' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mta_tax IS NULL) AS nulls, count(*) FILTER (WHERE isnan(mta_tax)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'tip_amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tip_amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tip_amount)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'tolls_amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tolls_amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tolls_amount)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'ehail_fee' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ehail_fee IS NULL) AS nulls, count(*) FILTER (WHERE isnan(ehail_fee)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'improvement_surcharge' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE improvement_surcharge IS NULL) AS nulls, count(*) FILTER (WHERE isnan(improvement_surcharge)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'total_amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE total_amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(total_amount)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'payment_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_type IS NULL) AS nulls, count(*) FILTER (WHERE isnan(payment_type)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'trip_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE trip_type IS NULL) AS nulls, count(*) FILTER (WHERE isnan(trip_type)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
UNION ALL
SELECT batch_year, batch_month, 'congestion_surcharge' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS nulls, count(*) FILTER (WHERE isnan(congestion_surcharge)) AS nans
FROM current_raw GROUP BY batch_year, batch_month
