, i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS cost FROM items GROUP BY order_id),
p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM pays GROUP BY order_id),
a AS (
  SELECT order_id, o.order_status, i.order_id IS NOT NULL AS has_items, p.order_id IS NOT NULL AS has_payments,
         CAST(coalesce(cost, 0) AS DECIMAL(22,2)) AS order_total, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid
  FROM (SELECT DISTINCT order_id, order_status FROM ord) o FULL JOIN i USING (order_id) FULL JOIN p USING (order_id))
SELECT order_id, order_status, order_total, paid, CAST(paid - order_total AS DECIMAL(23,2)) AS difference,
       CASE WHEN NOT has_payments THEN 'unpaid' WHEN NOT has_items THEN 'no_items' WHEN paid < order_total THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM a WHERE paid <> order_total
