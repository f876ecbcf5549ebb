, m AS (
  SELECT order_month, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
         sum(revenue) AS revenue, CAST(sum(revenue) * 100 AS HUGEINT) AS rc, sum(items_count) AS it
  FROM commercial GROUP BY order_month)
SELECT order_month, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(rc) * ((2 * abs(rc) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(12,2)) AS average_order_value,
       CAST(CAST((2 * it * 100 + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(12,2)) AS average_basket_size
FROM m
