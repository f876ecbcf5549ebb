, b AS (
  SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo, CAST(max(order_purchase_timestamp) AS DATE) AS hi
  FROM shop_orders),
st0 AS (
  SELECT DISTINCT c.customer_state AS value
  FROM ord o
  JOIN (SELECT DISTINCT order_id FROM mitems) i ON i.order_id = o.order_id
  JOIN cust c ON o.customer_id = c.customer_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable'))
SELECT 'orders' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM morders
UNION ALL SELECT 'items', CAST(count(*) AS BIGINT) FROM mitems WHERE order_id IN (SELECT order_id FROM morders)
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM pays WHERE order_id IN (SELECT order_id FROM morders)
UNION ALL SELECT 'months', CAST(date_diff('month', date_trunc('month', lo), date_trunc('month', hi)) + 1 AS BIGINT) FROM b
UNION ALL SELECT 'states', CAST(count(*) AS BIGINT) FROM st0
UNION ALL SELECT 'categories', CAST(count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM mitems
UNION ALL SELECT 'sellers', CAST(count(DISTINCT seller_id) + max(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM mitems
UNION ALL SELECT 'meta', CAST(1 AS BIGINT)
