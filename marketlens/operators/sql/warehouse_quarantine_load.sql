, good_sellers AS (
  SELECT DISTINCT seller_id FROM sel WHERE seller_id IS NOT NULL AND coalesce(regexp_full_match(seller_state, '[A-Z]{2}'), true)),
good_customers AS (
  SELECT DISTINCT customer_id FROM cust WHERE customer_id IS NOT NULL AND coalesce(regexp_full_match(customer_state, '[A-Z]{2}'), true)),
good_products AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
good_orders AS (
  SELECT DISTINCT order_id FROM ord
  WHERE order_id IS NOT NULL
    AND coalesce(order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'), true)
    AND (customer_id IS NULL OR customer_id IN (FROM good_customers))),
good_items AS (
  SELECT DISTINCT order_id, order_item_id FROM items
  WHERE order_item_id IS NOT NULL AND order_id IN (FROM good_orders)
    AND coalesce(order_item_id >= 1 AND price >= 0 AND freight_value >= 0, true)
    AND (product_id IS NULL OR product_id IN (FROM good_products)) AND (seller_id IS NULL OR seller_id IN (FROM good_sellers))),
good_payments AS (
  SELECT DISTINCT order_id, payment_sequential FROM pays
  WHERE payment_sequential IS NOT NULL AND order_id IN (FROM good_orders)
    AND coalesce(payment_sequential >= 1 AND payment_installments >= 0 AND payment_value >= 0, true)
    AND coalesce(payment_type IN ('boleto', 'credit_card', 'debit_card', 'voucher', 'not_defined'), true)),
good_reviews AS (
  SELECT DISTINCT review_id, order_id FROM revs
  WHERE review_id IS NOT NULL AND order_id IN (FROM good_orders) AND coalesce(review_score BETWEEN 1 AND 5, true)),
counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS i, (SELECT count(*) FROM cust) AS d, (SELECT count(*) FROM good_customers) AS p
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sel), (SELECT count(*) FROM good_sellers)
  UNION ALL SELECT 'product_categories', (SELECT count(*) FROM cats), (SELECT count(*) FROM cats), (SELECT count(*) FROM cats)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (
      CASE WHEN coalesce(trim(product_category_name, ' '), '') = '' THEN 'unknown' ELSE product_category_name END AS product_category_name)
    FROM products)), (SELECT count(*) FROM good_products)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ord), (SELECT count(*) FROM good_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM items), (SELECT count(*) FROM good_items)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM pays), (SELECT count(*) FROM good_payments)
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM revs), (SELECT count(*) FROM good_reviews)
  UNION ALL SELECT 'geolocation', count(*), count(*), count(*) FROM geolocation)
SELECT table_name, i AS rows_in, i - d AS repeats_removed, d - p AS rows_quarantined, p AS rows_published FROM counts
