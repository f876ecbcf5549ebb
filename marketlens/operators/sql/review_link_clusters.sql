-- standalone
WITH RECURSIVE
e AS (SELECT DISTINCT review_id, order_id FROM order_reviews),
reach(o, m) AS (
  SELECT order_id, order_id FROM e
  UNION
  SELECT r.o, e2.order_id
  FROM reach r JOIN e e1 ON e1.order_id = r.m JOIN e e2 ON e2.review_id = e1.review_id),
label AS (SELECT o AS order_id, min(m) AS cluster_id FROM reach GROUP BY o),
g AS (
  SELECT l.cluster_id, count(DISTINCT l.order_id) AS orders, count(DISTINCT e.review_id) AS reviews
  FROM label l JOIN e ON e.order_id = l.order_id GROUP BY l.cluster_id)
SELECT cluster_id, CAST(orders AS BIGINT) AS orders, CAST(reviews AS BIGINT) AS reviews
FROM g WHERE orders >= 2 ORDER BY cluster_id
