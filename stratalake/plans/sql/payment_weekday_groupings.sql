SELECT CASE grouping(payment_name, weekday_name) WHEN 0 THEN 'both' WHEN 1 THEN 'payment' WHEN 2 THEN 'weekday'
            ELSE 'none' END AS grouping_level,
       payment_name, weekday_name, count(*) AS trips, avg(total_amount) AS avg_total
FROM star GROUP BY CUBE (payment_name, weekday_name)
