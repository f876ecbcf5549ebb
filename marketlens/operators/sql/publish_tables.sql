SELECT 'customers' AS name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'sellers', CAST(count(*) AS BIGINT) FROM sellers
UNION ALL SELECT 'product_categories', CAST(count(*) AS BIGINT) FROM product_categories
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_payments', CAST(count(*) AS BIGINT) FROM order_payments
UNION ALL SELECT 'order_reviews', CAST(count(*) AS BIGINT) FROM order_reviews
UNION ALL SELECT 'geolocation', CAST(count(*) AS BIGINT) FROM geolocation
UNION ALL SELECT 'order_items_enriched', CAST(count(*) AS BIGINT) FROM enriched
UNION ALL SELECT 'order_summary', CAST(count(*) AS BIGINT) FROM summary
UNION ALL SELECT 'monthly_sales', CAST(count(DISTINCT order_month) + max(CASE WHEN order_month IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM commercial
UNION ALL SELECT 'customer_metrics', CAST(count(DISTINCT customer_unique_id) + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM commercial
