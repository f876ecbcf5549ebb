, m AS (
  SELECT customer_unique_id, CAST(max(order_purchase_timestamp) AS DATE) AS last_day, count(*) AS order_count,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS spent
  FROM commercial WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING max(order_purchase_timestamp) IS NOT NULL)
SELECT customer_unique_id, CAST(date_diff('day', last_day, max(last_day) OVER ()) AS INTEGER) AS recency_days, order_count,
       spent AS customer_lifetime_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM m
