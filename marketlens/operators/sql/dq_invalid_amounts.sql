SELECT 'order_items.price' AS check_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS invalid_rows FROM order_items
UNION ALL
SELECT 'order_items.freight_value', CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_payments.payment_value', CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT) FROM order_payments
