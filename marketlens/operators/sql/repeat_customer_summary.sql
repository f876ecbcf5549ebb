, m AS (
  SELECT customer_unique_id, count(*) AS n, sum(revenue) AS clv FROM commercial GROUP BY customer_unique_id),
g AS (
  SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeaters,
         CAST(sum(clv) * 100 AS HUGEINT) AS cs, count(clv) AS cn, max(clv) AS max_clv FROM m)
SELECT CAST(customers AS BIGINT) AS customers, CAST(repeaters AS BIGINT) AS repeat_customers,
       CAST(CASE WHEN customers > 0 THEN CAST((2 * repeaters * 10000 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS repeat_customer_rate,
       CAST(CASE WHEN cn > 0 THEN CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_clv,
       CAST(max_clv AS DECIMAL(22,2)) AS max_clv
FROM g
