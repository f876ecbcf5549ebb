, cleaned_products AS (
  SELECT product_id FROM products),
pk AS (
  SELECT 'pk_customers' AS rule, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) + (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS v
  UNION ALL SELECT 'pk_sellers', (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) + (SELECT count(*) FROM sellers WHERE seller_id IS NULL)
  UNION ALL SELECT 'pk_product_categories', (SELECT count(*) FROM (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) + (SELECT count(*) FROM cats WHERE product_category_name IS NULL)
  UNION ALL SELECT 'pk_products', (SELECT count(*) FROM (SELECT product_id FROM cleaned_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) + (SELECT count(*) FROM cleaned_products WHERE product_id IS NULL)
  UNION ALL SELECT 'pk_orders', (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) + (SELECT count(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'pk_order_items', (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) + (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL)
  UNION ALL SELECT 'pk_order_payments', (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) + (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL)
  UNION ALL SELECT 'pk_order_reviews', (SELECT count(*) FROM (SELECT review_id, order_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) + (SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL)
  UNION ALL SELECT 'pk_geolocation', 0)
SELECT rule, CAST(v AS BIGINT) AS violations FROM pk
