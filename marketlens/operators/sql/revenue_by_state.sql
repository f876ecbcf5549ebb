, g AS (
  SELECT customer_state, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_unique_id) AS customers, sum(price) AS revenue
  FROM enriched WHERE is_commercial_order GROUP BY customer_state)
SELECT customer_state, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN orders > 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_order_value,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS state_rank
FROM g ORDER BY revenue DESC NULLS FIRST
