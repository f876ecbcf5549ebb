, t AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in,
         (SELECT count(DISTINCT customer_id) FROM customers) + (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS rows_out,
         (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'sellers', (SELECT count(*) FROM sellers),
         (SELECT count(DISTINCT seller_id) FROM sellers) + (SELECT count(*) FROM sellers WHERE seller_id IS NULL),
         (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'product_categories', (SELECT count(*) FROM product_categories),
         (SELECT count(DISTINCT product_category_name) FROM product_categories) + (SELECT count(*) FROM product_categories WHERE product_category_name IS NULL),
         (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM product_categories WHERE product_category_name IS NOT NULL) GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(DISTINCT product_id) FROM products) + (SELECT count(*) FROM products WHERE product_id IS NULL),
         (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(DISTINCT order_id) FROM shop_orders) + (SELECT count(*) FROM shop_orders WHERE order_id IS NULL),
         (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_items', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) + (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL),
         (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_payments', (SELECT count(*) FROM order_payments),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) + (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL),
         (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
         (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) + (SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL),
         (SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(conflicting_keys AS BIGINT) AS conflicting_keys
FROM t
