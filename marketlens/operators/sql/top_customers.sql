, m AS (
  SELECT customer_unique_id, count(*) AS n, sum(revenue) AS clv,
         CAST(sum(revenue) * 100 AS HUGEINT) AS rc, sum(items_count) AS it
  FROM commercial GROUP BY customer_unique_id),
top AS (SELECT * FROM m ORDER BY clv DESC NULLS FIRST, customer_unique_id ASC NULLS LAST LIMIT 20)
SELECT customer_unique_id, CAST(n AS BIGINT) AS order_count, CAST(clv AS DECIMAL(22,2)) AS customer_lifetime_value,
       CAST(CAST(sign(rc) * ((2 * abs(rc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_order_value,
       CAST(CAST((2 * it * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_basket_size,
       CAST(rank() OVER (ORDER BY clv DESC NULLS FIRST) AS INTEGER) AS clv_rank
FROM top
