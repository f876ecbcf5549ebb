, g AS (
  SELECT category_name, count(DISTINCT order_id) AS orders, count(*) AS units_sold,
         sum(price) AS revenue, CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn
  FROM enriched WHERE is_commercial_order GROUP BY category_name)
SELECT category_name, CAST(orders AS BIGINT) AS orders, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_product_price,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue DESC NULLS FIRST
