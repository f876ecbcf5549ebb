, g AS (
  SELECT payment_installments, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
         sum(payment_value) AS payment_value, CAST(sum(payment_value) * 100 AS HUGEINT) AS pc,
         count(payment_value) AS pn
  FROM pays GROUP BY payment_installments)
SELECT payment_installments, CAST(payment_rows AS BIGINT) AS payment_rows, CAST(orders AS BIGINT) AS orders,
       CAST(payment_value AS DECIMAL(22,2)) AS payment_value,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_payment_value
FROM g ORDER BY payment_installments NULLS LAST
