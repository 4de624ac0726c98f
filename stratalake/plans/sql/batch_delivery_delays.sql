SELECT batch_year, batch_month, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE content_type = 'application/vnd.apache.parquet') AS parquet_deliveries,
       count(*) FILTER (WHERE content_type = 'application/xml') AS error_bodies,
       (epoch(min(delivered_at) FILTER (WHERE content_type = 'application/vnd.apache.parquet'))
        - epoch(make_timestamp(CASE WHEN batch_month = 12 THEN batch_year + 1 ELSE batch_year END,
                               CASE WHEN batch_month = 12 THEN 1 ELSE batch_month + 1 END, 1, 0, 0, 0))) / 86400.0
         AS first_days,
       (epoch(max(delivered_at) FILTER (WHERE content_type = 'application/vnd.apache.parquet'))
        - epoch(make_timestamp(CASE WHEN batch_month = 12 THEN batch_year + 1 ELSE batch_year END,
                               CASE WHEN batch_month = 12 THEN 1 ELSE batch_month + 1 END, 1, 0, 0, 0))) / 86400.0
         AS last_days
FROM trip_files GROUP BY 1, 2
