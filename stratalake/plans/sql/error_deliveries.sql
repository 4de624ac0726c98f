SELECT e.file_id, e.file_name, e.batch_year, e.batch_month, e.delivered_at,
       CASE WHEN regexp_matches(e.error_body, '<Code>[\s\S]*?</Code>')
            THEN regexp_extract(e.error_body, '<Code>([\s\S]*?)</Code>', 1) END AS error_code,
       coalesce((SELECT min(p.delivered_at) FROM trip_files p
                 WHERE p.file_name = e.file_name AND p.content_type = 'application/vnd.apache.parquet')
                < e.delivered_at, false) AS after_good
FROM trip_files e WHERE e.content_type = 'application/xml'
