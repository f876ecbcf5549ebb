, due AS (SELECT order_id, min(shipping_limit_date) AS due FROM items GROUP BY order_id),
late AS (
  SELECT s.order_month, s.avg_review_score,
         CASE WHEN o.order_delivered_carrier_date > due.due THEN 'seller'
              WHEN o.order_delivered_carrier_date IS NULL OR due.due IS NULL THEN 'unknown' ELSE 'carrier' END AS responsible,
         date_sub('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS seconds
  FROM commercial s JOIN ord o USING (order_id) LEFT JOIN due USING (order_id) WHERE s.is_delayed)
SELECT order_month, responsible, count(*) AS late_orders,
       CAST((200 * sum(seconds) + 86400 * count(*)) // (2 * 86400 * count(*)) * 0.01 AS DECIMAL(12,2)) AS average_days_late,
       CASE WHEN count(avg_review_score) > 0 THEN CAST((2 * CAST(sum(avg_review_score) * 100 AS BIGINT) + count(avg_review_score))
         // (2 * count(avg_review_score)) * 0.01 AS DECIMAL(12,2)) END AS average_review_score
FROM late GROUP BY order_month, responsible
