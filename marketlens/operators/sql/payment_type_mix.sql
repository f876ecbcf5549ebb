, g AS (
  SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
         sum(payment_value) AS payment_value
  FROM pays GROUP BY payment_type),
t AS (SELECT CAST(sum(payment_value) * 100 AS HUGEINT) AS total FROM g)
SELECT payment_type, CAST(payment_rows AS BIGINT) AS payment_rows, CAST(orders AS BIGINT) AS orders,
       CAST(payment_value AS DECIMAL(22,2)) AS payment_value,
       CAST(CASE WHEN t.total <> 0 THEN
         CAST(sign(payment_value) * sign(t.total) *
              ((2 * abs(CAST(payment_value * 100 AS HUGEINT)) * 10000 + abs(t.total)) // (2 * abs(t.total)))
              AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS payment_value_share,
       CAST(rank() OVER (ORDER BY payment_value DESC NULLS FIRST) AS INTEGER) AS payment_rank
FROM g, t ORDER BY payment_value DESC NULLS FIRST
