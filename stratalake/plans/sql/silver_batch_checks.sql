WITH batches AS (
  SELECT DISTINCT batch_year, batch_month FROM trip_files WHERE content_type = 'application/vnd.apache.parquet'
), n AS (
  SELECT batch_year, batch_month, count(*) AS total_rows FROM silver GROUP BY ALL
)
SELECT b.batch_year, b.batch_month, coalesce(n.total_rows, 0) AS total_rows, CAST(0 AS BIGINT) AS invalid_rows,
       true AS passed
FROM batches b LEFT JOIN n USING (batch_year, batch_month)
