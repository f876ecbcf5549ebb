, pairs AS (SELECT DISTINCT customer_unique_id, order_month FROM commercial),
c AS (
  SELECT customer_unique_id, order_month,
         min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
  FROM pairs),
a AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number,
         count(DISTINCT customer_unique_id) AS active
  FROM c WHERE cohort_month IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, max(CASE WHEN month_number = 0 THEN active END) OVER (PARTITION BY cohort_month) AS cc FROM a)
SELECT cohort_month, month_number, CAST(cc AS BIGINT) AS cohort_customers, CAST(active AS BIGINT) AS active_customers,
       CAST(CASE WHEN cc > 0 THEN CAST((2 * active * 10000 + cc) // (2 * cc) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS retention_rate
FROM s ORDER BY cohort_month, month_number
