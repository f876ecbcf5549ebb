, g AS (
  SELECT product_id, category_name, count(*) AS units_sold, count(DISTINCT order_id) AS orders,
         sum(price) AS revenue, CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn
  FROM enriched WHERE is_commercial_order GROUP BY product_id, category_name),
r AS (
  SELECT *, rank() OVER (ORDER BY units_sold DESC, revenue DESC NULLS FIRST) AS best,
            rank() OVER (ORDER BY units_sold ASC, revenue ASC NULLS LAST) AS worst
  FROM g),
u AS (
  SELECT 'best_selling' AS segment, best AS rank, * FROM r WHERE best <= 10
  UNION ALL
  SELECT 'worst_selling', worst, * FROM r WHERE worst <= 10)
SELECT segment, CAST(rank AS INTEGER) AS rank, product_id, category_name, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_price
FROM u ORDER BY segment, rank
