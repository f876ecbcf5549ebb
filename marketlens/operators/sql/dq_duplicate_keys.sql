SELECT * FROM (
  SELECT 'customers.customer_id' AS check_name,
         CAST((SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_keys
  UNION ALL
  SELECT 'orders.order_id', CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'products.product_id', CAST((SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS BIGINT)
) WHERE duplicated_keys > 0
