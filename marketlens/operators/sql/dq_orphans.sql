SELECT 'orders_without_customer' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'items_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'payments_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'reviews_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_reviews
