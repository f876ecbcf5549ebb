-- standalone: every day set against every order
WITH o AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE::TIMESTAMP, max(order_purchase_timestamp)::DATE::TIMESTAMP,
                                INTERVAL 1 DAY)) AS day FROM o),
open AS (
  SELECT day, CASE WHEN order_delivered_carrier_date < day + INTERVAL 1 DAY THEN 'in_transit'
                   WHEN order_approved_at < day + INTERVAL 1 DAY THEN 'awaiting_handover' ELSE 'awaiting_approval' END AS stage,
         coalesce(order_estimated_delivery_date < day + INTERVAL 1 DAY, false) AS overdue
  FROM days JOIN o ON order_purchase_timestamp < day + INTERVAL 1 DAY
  WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date >= day + INTERVAL 1 DAY)
SELECT CAST(d.day AS DATE) AS day, s.stage, count(open.day) AS open_orders, count(open.day) FILTER (overdue) AS overdue_orders
FROM days d CROSS JOIN (VALUES ('awaiting_approval'), ('awaiting_handover'), ('in_transit')) s(stage)
LEFT JOIN open ON open.day = d.day AND open.stage = s.stage
GROUP BY d.day, s.stage
