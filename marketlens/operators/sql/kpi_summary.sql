, per AS (
  SELECT customer_unique_id, count(*) AS n FROM commercial GROUP BY customer_unique_id),
k AS (
  SELECT sum(revenue) AS revenue, count(*) AS orders,
         sum(delivery_days) AS ds, count(delivery_days) AS dn,
         CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss, count(avg_review_score) AS sn
  FROM commercial),
p AS (
  SELECT count(customer_unique_id) AS customers,
         count(customer_unique_id) FILTER (WHERE n > 1) AS repeaters
  FROM per)
SELECT CAST(k.revenue AS DECIMAL(22,2)) AS revenue, CAST(k.orders AS BIGINT) AS orders,
       CAST(CASE WHEN k.orders > 0 THEN CAST(sign(k.revenue) * ((2 * abs(CAST(k.revenue * 100 AS HUGEINT)) + k.orders) // (2 * k.orders)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_order_value,
       CAST(p.customers AS BIGINT) AS customers, CAST(p.repeaters AS BIGINT) AS repeat_customers,
       CAST(CASE WHEN p.customers > 0 THEN CAST((2 * p.repeaters * 10000 + p.customers) // (2 * p.customers) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS customer_retention_rate,
       CAST(CASE WHEN k.dn > 0 THEN CAST(sign(k.ds) * ((2 * abs(k.ds) * 100 + k.dn) // (2 * k.dn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_delivery_time_days,
       CAST(CASE WHEN k.sn > 0 THEN CAST(sign(k.ss) * ((2 * abs(k.ss) + k.sn) // (2 * k.sn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_review_score
FROM k, p
