WITH b AS (SELECT DISTINCT batch_year, batch_month FROM trip_files),
r AS (SELECT batch_year, batch_month, count(*) AS n FROM current_raw GROUP BY ALL),
c AS (SELECT batch_year, batch_month, count(*) AS n FROM complete GROUP BY ALL),
s AS (SELECT batch_year, batch_month, count(*) AS n FROM silver GROUP BY ALL)
SELECT b.batch_year, b.batch_month, coalesce(r.n, 0) AS raw_rows, coalesce(c.n, 0) AS complete_rows,
       coalesce(s.n, 0) AS silver_rows, CAST(0 AS BIGINT) AS invalid_rows, coalesce(s.n, 0) AS fact_rows
FROM b LEFT JOIN r USING (batch_year, batch_month) LEFT JOIN c USING (batch_year, batch_month)
LEFT JOIN s USING (batch_year, batch_month)
