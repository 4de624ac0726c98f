WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_year, batch_month, file_name
                               ORDER BY delivered_at DESC, file_id DESC) AS rn
  FROM trip_files WHERE content_type = 'application/vnd.apache.parquet'
), counts AS (
  SELECT batch_year, batch_month, file_name, count(*) AS deliveries,
         count(*) FILTER (WHERE content_type = 'application/xml') AS rejected
  FROM trip_files GROUP BY ALL
), rows_per_file AS (
  SELECT file_id, count(*) AS raw_rows FROM green_trips GROUP BY file_id
)
SELECT r.batch_year, r.batch_month, r.file_name, r.file_id AS landed_file_id, r.delivered_at AS landed_at,
       coalesce(n.raw_rows, 0) AS raw_rows, c.deliveries, c.rejected
FROM ranked r
JOIN counts c USING (batch_year, batch_month, file_name)
LEFT JOIN rows_per_file n ON n.file_id = r.file_id
WHERE r.rn = 1
