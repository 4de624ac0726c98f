SELECT batch_year, batch_month, file_name, file_id AS landed_file_id, delivered_at AS landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY batch_year, batch_month, file_name
                                   ORDER BY delivered_at DESC, file_id DESC) AS rn
      FROM trip_files WHERE content_type = 'application/vnd.apache.parquet') t
WHERE rn = 1
