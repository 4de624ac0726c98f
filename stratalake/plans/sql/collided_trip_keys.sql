SELECT trip_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS collision
FROM (SELECT *, count(*) AS n FROM silver GROUP BY ALL) t
GROUP BY trip_id HAVING sum(n) > 1
