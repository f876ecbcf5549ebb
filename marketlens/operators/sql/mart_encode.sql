, enc AS (SELECT *, row_number() OVER (ORDER BY purchased_at, order_id) - 1 AS order_idx FROM morders),
firsts AS (SELECT customer_unique_id, min(order_idx) AS f FROM enc GROUP BY customer_unique_id),
people AS (SELECT customer_unique_id, row_number() OVER (ORDER BY f) - 1 AS customer_idx FROM firsts),
b AS (
  SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo, CAST(max(order_purchase_timestamp) AS DATE) AS hi
  FROM shop_orders),
cal AS (
  SELECT strftime(CAST(g AS DATE), '%Y-%m') AS month, row_number() OVER (ORDER BY g) - 1 AS month_idx
  FROM b, generate_series(CAST(date_trunc('month', b.lo) AS TIMESTAMP),
                          CAST(date_trunc('month', b.hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g)),
st0 AS (
  SELECT DISTINCT c.customer_state AS value
  FROM ord o
  JOIN (SELECT DISTINCT order_id FROM mitems) i ON i.order_id = o.order_id
  JOIN cust c ON o.customer_id = c.customer_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')),
st AS (SELECT value, row_number() OVER (ORDER BY value NULLS FIRST) - 1 AS state_idx FROM st0)
SELECT CAST(e.order_idx AS BIGINT) AS order_idx, CAST(cal.month_idx AS INTEGER) AS month_idx,
       CAST(st.state_idx AS INTEGER) AS state_idx, CAST(p.customer_idx AS BIGINT) AS customer_idx,
       e.revenue, e.freight, e.item_count, e.delivery_days, e.delayed, e.review_score
FROM enc e
LEFT JOIN cal ON e.month = cal.month
LEFT JOIN st ON e.state IS NOT DISTINCT FROM st.value
LEFT JOIN people p ON e.customer_unique_id IS NOT DISTINCT FROM p.customer_unique_id
