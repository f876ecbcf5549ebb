, st AS (
  SELECT DISTINCT c.customer_state AS value
  FROM ord o
  JOIN (SELECT DISTINCT order_id FROM mitems) i ON i.order_id = o.order_id
  JOIN cust c ON o.customer_id = c.customer_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')),
ca AS (SELECT DISTINCT category AS value FROM mitems)
SELECT 'state' AS dimension, CAST(row_number() OVER (ORDER BY value NULLS FIRST) - 1 AS INTEGER) AS idx, value FROM st
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY value NULLS FIRST) - 1 AS INTEGER), value FROM ca
