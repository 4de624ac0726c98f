WITH RECURSIVE nodes AS (
  SELECT pickup_locationId AS id FROM silver UNION SELECT dropoff_locationId FROM silver
), pairs AS (
  SELECT least(pickup_locationId, dropoff_locationId) AS a, greatest(pickup_locationId, dropoff_locationId) AS b
  FROM silver WHERE pickup_locationId <> dropoff_locationId GROUP BY 1, 2 HAVING count(*) >= 5
), edges AS (
  SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs
), reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION SELECT reach.id, edges.b FROM reach JOIN edges ON reach.r = edges.a
)
-- result
SELECT CAST(id AS INTEGER) AS locationId, CAST(min(r) AS INTEGER) AS component_id, count(*) AS component_size
FROM reach GROUP BY id
