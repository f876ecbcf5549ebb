, cleaned_products AS (
  SELECT CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = ''
              THEN 'unknown' ELSE product_category_name END AS product_category_name
  FROM products)
SELECT 'orders.order_approved_at' AS check_name, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS missing_rows FROM shop_orders
UNION ALL
SELECT 'orders.order_delivered_customer_date', CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'reviews.review_comment_message', CAST(count(*) FILTER (WHERE review_comment_message IS NULL OR trim(review_comment_message, ' ') = '') AS BIGINT) FROM order_reviews
UNION ALL
SELECT 'products.product_category_name', CAST(count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = 'unknown') AS BIGINT) FROM cleaned_products
