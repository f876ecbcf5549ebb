, m AS (
  SELECT order_month, count(*) AS n, sum(items_count) AS it, sum(distinct_products) AS dp
  FROM commercial GROUP BY order_month)
SELECT order_month,
       CAST(CAST((2 * it * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS average_basket_size,
       CAST(CAST((2 * dp * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS average_distinct_products
FROM m ORDER BY order_month NULLS LAST
