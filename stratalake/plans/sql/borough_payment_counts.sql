SELECT pickup_borough,
       count(*) FILTER (WHERE payment_type = 1) AS card, count(*) FILTER (WHERE payment_type = 2) AS cash,
       count(*) FILTER (WHERE payment_type = 3) AS no_charge, count(*) FILTER (WHERE payment_type = 4) AS dispute,
       count(*) FILTER (WHERE payment_type = 5) AS unknown, count(*) AS total
FROM star GROUP BY 1
