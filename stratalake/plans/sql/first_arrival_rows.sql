SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
       arg_min(batch_year, (delivered_at, file_id)) AS batch_year,
       arg_min(batch_month, (delivered_at, file_id)) AS batch_month
FROM (SELECT r.*, f.delivered_at FROM first_raw r JOIN trip_files f USING (file_id)) t
GROUP BY ALL
