, g AS (
  SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS orders, count(*) AS units_sold,
         sum(price) AS revenue
  FROM enriched WHERE is_commercial_order GROUP BY seller_id, seller_state, seller_city),
top AS (SELECT * FROM g ORDER BY revenue DESC NULLS FIRST, seller_id ASC NULLS LAST,
                                  seller_state ASC NULLS LAST, seller_city ASC NULLS LAST LIMIT 20)
SELECT seller_id, seller_state, seller_city, CAST(orders AS BIGINT) AS orders,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS seller_rank
FROM top
