SELECT 'fk_products_category' AS rule, CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM cats)) AS BIGINT) AS violations
FROM (SELECT CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = '' THEN 'unknown' ELSE product_category_name END AS product_category_name FROM products)
UNION ALL
SELECT 'fk_orders_customer', CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'fk_order_items_order', CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'fk_order_items_product', CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'fk_order_items_seller', CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'fk_order_payments_order', CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'fk_order_reviews_order', CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_reviews
