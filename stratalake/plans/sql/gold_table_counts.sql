SELECT 'fact_trip' AS table_name, count(*) AS n_rows FROM silver
UNION ALL SELECT 'dim_weekday', count(*) FROM dim_weekday
UNION ALL SELECT 'dim_paymenttype', count(*) FROM dim_paymenttype
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
