, t AS (
  SELECT customer_state, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
         CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value
  FROM enriched WHERE is_commercial_order GROUP BY customer_state)
SELECT customer_state, orders, revenue, freight_value,
       CASE WHEN revenue > 0 AND freight_value >= 0 THEN CAST((20000 * CAST(freight_value * 100 AS HUGEINT) + CAST(revenue * 100 AS HUGEINT))
         // (2 * CAST(revenue * 100 AS HUGEINT)) * 0.0001 AS DECIMAL(12,4)) END AS freight_share
FROM t
