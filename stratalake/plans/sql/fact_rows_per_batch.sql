SELECT batch_year, batch_month, count(*) AS fact_rows FROM silver GROUP BY ALL
