-- Shared definitions for the reference queries (DuckDB dialect), over the
-- delivered tables green_trips, trip_files, taxi_zones and applicants.
current_files AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY batch_year, batch_month, file_name
                                       ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM trip_files WHERE content_type = 'application/vnd.apache.parquet') t
  WHERE rn = 1
),
current_raw AS (
  SELECT * FROM green_trips WHERE file_id IN (SELECT file_id FROM current_files)
),
first_files AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY batch_year, batch_month, file_name
                                       ORDER BY delivered_at, file_id) AS rn
    FROM trip_files WHERE content_type = 'application/vnd.apache.parquet') t
  WHERE rn = 1
),
first_raw AS (
  SELECT * FROM green_trips WHERE file_id IN (SELECT file_id FROM first_files)
),
complete_all AS (
  SELECT * FROM green_trips
  WHERE VendorID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND payment_type IS NOT NULL AND NOT isnan(payment_type)
    AND file_id IS NOT NULL AND batch_year IS NOT NULL AND batch_month IS NOT NULL
),
complete AS (
  SELECT * FROM complete_all WHERE file_id IN (SELECT file_id FROM current_files)
),
conformed_all AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(PULocationID AS INTEGER) AS pickup_locationId,
         CAST(DOLocationID AS INTEGER) AS dropoff_locationId,
         TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance, total_amount, fare_amount, tip_amount,
         CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(day(lpep_pickup_datetime) AS INTEGER) AS pickup_day,
         CAST(hour(lpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(minute(lpep_pickup_datetime) AS INTEGER) AS pickup_minute,
         CAST(dayofweek(lpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday,
         sha256(concat_ws('_', VendorID, lpep_pickup_datetime, PULocationID)) AS trip_id,
         (epoch(date_trunc('second', lpep_dropoff_datetime))
          - epoch(date_trunc('second', lpep_pickup_datetime))) / 60.0 AS trip_duration,
         batch_year, batch_month, file_id
  FROM complete_all
),
conformed AS (
  SELECT * EXCLUDE (file_id) FROM conformed_all WHERE file_id IN (SELECT file_id FROM current_files)
),
silver_all AS (
  SELECT * FROM conformed_all
  WHERE pickup_locationId BETWEEN 1 AND 265 AND dropoff_locationId BETWEEN 1 AND 265
    AND payment_type BETWEEN 1 AND 5 AND passenger_count BETWEEN 1 AND 6
    AND trip_distance > 0 AND total_amount > 0 AND fare_amount > 0 AND tip_amount >= 0
    AND pickup_year BETWEEN 2023 AND 2024 AND pickup_month BETWEEN 1 AND 12 AND pickup_day BETWEEN 1 AND 31
    AND pickup_hour BETWEEN 0 AND 23 AND pickup_minute BETWEEN 0 AND 59 AND trip_duration > 0
),
silver AS (
  SELECT * EXCLUDE (file_id) FROM silver_all WHERE file_id IN (SELECT file_id FROM current_files)
),
first_silver AS (
  SELECT * FROM silver_all WHERE file_id IN (SELECT file_id FROM first_files)
),
dim_weekday AS (
  SELECT * FROM (VALUES (1, 'Sunday'), (2, 'Monday'), (3, 'Tuesday'), (4, 'Wednesday'), (5, 'Thursday'),
                        (6, 'Friday'), (7, 'Saturday')) t(pickup_weekday, description)
),
dim_paymenttype AS (
  SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                        (6, 'Voided trip')) t(payment_type, description)
),
dim_location AS (
  SELECT CAST(LocationID AS INTEGER) AS locationId, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
),
star AS (
  SELECT s.*, w.description AS weekday_name, p.description AS payment_name,
         pl.borough AS pickup_borough, pl.zone AS pickup_zone, pl.service_zone AS pickup_service_zone,
         dl.borough AS dropoff_borough, dl.zone AS dropoff_zone, dl.service_zone AS dropoff_service_zone
  FROM silver s
  LEFT JOIN dim_weekday w ON s.pickup_weekday = w.pickup_weekday
  LEFT JOIN dim_paymenttype p ON s.payment_type = p.payment_type
  LEFT JOIN dim_location pl ON s.pickup_locationId = pl.locationId
  LEFT JOIN dim_location dl ON s.dropoff_locationId = dl.locationId
)
