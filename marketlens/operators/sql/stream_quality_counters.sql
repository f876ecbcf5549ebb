SELECT 'order_items.price' AS check_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items.freight_value', CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_payments.payment_value', CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT) FROM order_payments
UNION ALL SELECT 'approved_before_purchase', CAST(count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'carrier_before_purchase', CAST(count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'delivered_before_purchase', CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'delayed_orders', CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) FROM shop_orders
