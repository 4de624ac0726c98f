WITH p AS (
  SELECT file_name, file_id,
         row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS k
  FROM trip_files WHERE content_type = 'application/vnd.apache.parquet'
), pairs AS (
  SELECT file_name, max(CASE WHEN rn = 2 THEN file_id END) AS old_file_id,
         max(CASE WHEN rn = 1 THEN file_id END) AS new_file_id
  FROM p WHERE k >= 2 GROUP BY 1
), tagged AS (
  SELECT pr.file_name, g.file_id = pr.old_file_id AS is_old, g.VendorID, g.lpep_pickup_datetime, g.lpep_dropoff_datetime, g.store_and_fwd_flag, g.RatecodeID, g.PULocationID, g.DOLocationID, g.passenger_count, g.trip_distance, g.fare_amount, g.extra, g.mta_tax, g.tip_amount, g.tolls_amount, g.ehail_fee, g.improvement_surcharge, g.total_amount, g.payment_type, g.trip_type, g.congestion_surcharge
  FROM green_trips g JOIN pairs pr ON g.file_id = pr.old_file_id OR g.file_id = pr.new_file_id
), per_row AS (
  SELECT file_name, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, count(*) FILTER (WHERE is_old) AS o, count(*) FILTER (WHERE NOT is_old) AS w
  FROM tagged GROUP BY ALL
), totals AS (
  SELECT file_name, sum(o) AS old_rows, sum(w) AS new_rows, sum(greatest(w - o, 0)) AS added,
         sum(greatest(o - w, 0)) AS removed
  FROM per_row GROUP BY 1
)
SELECT pr.file_name, pr.old_file_id, pr.new_file_id, CAST(coalesce(t.old_rows, 0) AS BIGINT) AS old_rows,
       CAST(coalesce(t.new_rows, 0) AS BIGINT) AS new_rows, CAST(coalesce(t.added, 0) AS BIGINT) AS added,
       CAST(coalesce(t.removed, 0) AS BIGINT) AS removed
FROM pairs pr LEFT JOIN totals t USING (file_name)
