, s00_cleaned_products AS (
  SELECT CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = ''
              THEN 'unknown' ELSE product_category_name END AS product_category_name
  FROM products),
s00_result AS (
SELECT 'orders.order_approved_at' AS check_name, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS missing_rows FROM shop_orders
UNION ALL
SELECT 'orders.order_delivered_customer_date', CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'reviews.review_comment_message', CAST(count(*) FILTER (WHERE review_comment_message IS NULL OR trim(review_comment_message, ' ') = '') AS BIGINT) FROM order_reviews
UNION ALL
SELECT 'products.product_category_name', CAST(count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = 'unknown') AS BIGINT) FROM s00_cleaned_products)
, s01_result AS (
SELECT * FROM (
  SELECT 'customers.customer_id' AS check_name,
         CAST((SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_keys
  UNION ALL
  SELECT 'orders.order_id', CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'products.product_id', CAST((SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS BIGINT)
) WHERE duplicated_keys > 0)
, s02_result AS (
SELECT 'order_items.price' AS check_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS invalid_rows FROM order_items
UNION ALL
SELECT 'order_items.freight_value', CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_payments.payment_value', CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT) FROM order_payments)
, s03_result AS (
SELECT
  CAST(count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS BIGINT) AS approved_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS BIGINT) AS carrier_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) AS delivered_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS delayed_orders
FROM shop_orders)
, s04_result AS (
SELECT 'orders_without_customer' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'items_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'payments_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'reviews_without_order', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) FROM order_reviews)
, s05_p AS (
  SELECT CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = ''
              THEN 'unknown' ELSE product_category_name END AS product_category_name
  FROM products),
s05_result AS (
SELECT s05_p.product_category_name, CAST(count(*) AS BIGINT) AS products_count
FROM s05_p LEFT JOIN cats k ON s05_p.product_category_name = k.product_category_name
WHERE k.product_category_name_english IS NULL OR k.product_category_name_english = s05_p.product_category_name
GROUP BY s05_p.product_category_name ORDER BY products_count DESC)
, s06_per AS (
  SELECT customer_unique_id, count(*) AS n FROM commercial GROUP BY customer_unique_id),
s06_k AS (
  SELECT sum(revenue) AS revenue, count(*) AS orders,
         sum(delivery_days) AS ds, count(delivery_days) AS dn,
         CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss, count(avg_review_score) AS sn
  FROM commercial),
s06_p AS (
  SELECT count(customer_unique_id) AS customers,
         count(customer_unique_id) FILTER (WHERE n > 1) AS repeaters
  FROM s06_per),
s06_result AS (
SELECT CAST(s06_k.revenue AS DECIMAL(22,2)) AS revenue, CAST(s06_k.orders AS BIGINT) AS orders,
       CAST(CASE WHEN s06_k.orders > 0 THEN CAST(sign(s06_k.revenue) * ((2 * abs(CAST(s06_k.revenue * 100 AS HUGEINT)) + s06_k.orders) // (2 * s06_k.orders)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_order_value,
       CAST(s06_p.customers AS BIGINT) AS customers, CAST(s06_p.repeaters AS BIGINT) AS repeat_customers,
       CAST(CASE WHEN s06_p.customers > 0 THEN CAST((2 * s06_p.repeaters * 10000 + s06_p.customers) // (2 * s06_p.customers) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS customer_retention_rate,
       CAST(CASE WHEN s06_k.dn > 0 THEN CAST(sign(s06_k.ds) * ((2 * abs(s06_k.ds) * 100 + s06_k.dn) // (2 * s06_k.dn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_delivery_time_days,
       CAST(CASE WHEN s06_k.sn > 0 THEN CAST(sign(s06_k.ss) * ((2 * abs(s06_k.ss) + s06_k.sn) // (2 * s06_k.sn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_review_score
FROM s06_k, s06_p)
, s07_m AS (
  SELECT order_month, count(*) AS orders, sum(revenue) AS revenue,
         CAST(sum(revenue) * 100 AS HUGEINT) AS rc
  FROM commercial WHERE order_month IS NOT NULL GROUP BY order_month),
s07_cal AS (
  SELECT CAST(g AS DATE) AS order_month
  FROM (SELECT min(order_month) AS lo, max(order_month) AS hi FROM s07_m) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g)),
s07_f AS (
  SELECT s07_cal.order_month, CAST(COALESCE(s07_m.orders, 0) AS BIGINT) AS orders,
         CAST(COALESCE(s07_m.revenue, 0) AS DECIMAL(22,2)) AS revenue,
         CAST(COALESCE(CAST(sign(s07_m.rc) * ((2 * abs(s07_m.rc) + s07_m.orders) // (2 * s07_m.orders)) AS DECIMAL(38,0)) * 0.01, 0)
              AS DECIMAL(12,2)) AS average_order_value
  FROM s07_cal LEFT JOIN s07_m ON s07_cal.order_month = s07_m.order_month
  UNION ALL
  SELECT NULL, 0, CAST(0 AS DECIMAL(22,2)), CAST(0 AS DECIMAL(12,2)) WHERE NOT EXISTS (SELECT 1 FROM s07_m)),
s07_w AS (
  SELECT *, lag(revenue) OVER (ORDER BY order_month) AS previous_month_revenue,
            lead(revenue) OVER (ORDER BY order_month) AS next_month_revenue
  FROM s07_f),
s07_result AS (
SELECT order_month, orders, revenue, average_order_value, previous_month_revenue, next_month_revenue,
       CAST(revenue - previous_month_revenue AS DECIMAL(23,2)) AS revenue_mom_change,
       CASE WHEN previous_month_revenue IS NULL THEN 'first_month'
            WHEN revenue > previous_month_revenue THEN 'growth'
            WHEN revenue < previous_month_revenue THEN 'decline' ELSE 'flat' END AS revenue_trend
FROM s07_w ORDER BY order_month)
, s08_g AS (
  SELECT category_name, count(DISTINCT order_id) AS orders, count(*) AS units_sold,
         sum(price) AS revenue, CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn
  FROM enriched WHERE is_commercial_order GROUP BY category_name),
s08_result AS (
SELECT category_name, CAST(orders AS BIGINT) AS orders, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_product_price,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM s08_g ORDER BY revenue DESC NULLS FIRST)
, s09_g AS (
  SELECT customer_state, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_unique_id) AS customers, sum(price) AS revenue
  FROM enriched WHERE is_commercial_order GROUP BY customer_state),
s09_result AS (
SELECT customer_state, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN orders > 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_order_value,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS state_rank
FROM s09_g ORDER BY revenue DESC NULLS FIRST)
, s10_g AS (
  SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS orders, count(*) AS units_sold,
         sum(price) AS revenue
  FROM enriched WHERE is_commercial_order GROUP BY seller_id, seller_state, seller_city),
s10_top AS (SELECT * FROM s10_g ORDER BY revenue DESC NULLS FIRST, seller_id ASC NULLS LAST,
                                  seller_state ASC NULLS LAST, seller_city ASC NULLS LAST LIMIT 20),
s10_result AS (
SELECT seller_id, seller_state, seller_city, CAST(orders AS BIGINT) AS orders,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS seller_rank
FROM s10_top)
, s11_m AS (
  SELECT customer_unique_id, count(*) AS n, sum(revenue) AS clv FROM commercial GROUP BY customer_unique_id),
s11_g AS (
  SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeaters,
         CAST(sum(clv) * 100 AS HUGEINT) AS cs, count(clv) AS cn, max(clv) AS max_clv FROM s11_m),
s11_result AS (
SELECT CAST(customers AS BIGINT) AS customers, CAST(repeaters AS BIGINT) AS repeat_customers,
       CAST(CASE WHEN customers > 0 THEN CAST((2 * repeaters * 10000 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS repeat_customer_rate,
       CAST(CASE WHEN cn > 0 THEN CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)) AS average_clv,
       CAST(max_clv AS DECIMAL(22,2)) AS max_clv
FROM s11_g)
, s12_m AS (
  SELECT customer_unique_id, count(*) AS n, sum(revenue) AS clv,
         CAST(sum(revenue) * 100 AS HUGEINT) AS rc, sum(items_count) AS it
  FROM commercial GROUP BY customer_unique_id),
s12_top AS (SELECT * FROM s12_m ORDER BY clv DESC NULLS FIRST, customer_unique_id ASC NULLS LAST LIMIT 20),
s12_result AS (
SELECT customer_unique_id, CAST(n AS BIGINT) AS order_count, CAST(clv AS DECIMAL(22,2)) AS customer_lifetime_value,
       CAST(CAST(sign(rc) * ((2 * abs(rc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_order_value,
       CAST(CAST((2 * it * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_basket_size,
       CAST(rank() OVER (ORDER BY clv DESC NULLS FIRST) AS INTEGER) AS clv_rank
FROM s12_top)
, s13_pairs AS (SELECT DISTINCT customer_unique_id, order_month FROM commercial),
s13_c AS (
  SELECT customer_unique_id, order_month,
         min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
  FROM s13_pairs),
s13_a AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number,
         count(DISTINCT customer_unique_id) AS active
  FROM s13_c WHERE cohort_month IS NOT NULL GROUP BY 1, 2),
s13_s AS (
  SELECT *, max(CASE WHEN month_number = 0 THEN active END) OVER (PARTITION BY cohort_month) AS cc FROM s13_a),
s13_result AS (
SELECT cohort_month, month_number, CAST(cc AS BIGINT) AS cohort_customers, CAST(active AS BIGINT) AS active_customers,
       CAST(CASE WHEN cc > 0 THEN CAST((2 * active * 10000 + cc) // (2 * cc) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS retention_rate
FROM s13_s ORDER BY cohort_month, month_number)
, s14_m AS (
  SELECT order_month, count(*) AS n, sum(items_count) AS it, sum(distinct_products) AS dp
  FROM commercial GROUP BY order_month),
s14_result AS (
SELECT order_month,
       CAST(CAST((2 * it * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS average_basket_size,
       CAST(CAST((2 * dp * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS average_distinct_products
FROM s14_m ORDER BY order_month NULLS LAST)
, s15_g AS (
  SELECT product_id, category_name, count(*) AS units_sold, count(DISTINCT order_id) AS orders,
         sum(price) AS revenue, CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn
  FROM enriched WHERE is_commercial_order GROUP BY product_id, category_name),
s15_r AS (
  SELECT *, rank() OVER (ORDER BY units_sold DESC, revenue DESC NULLS FIRST) AS best,
            rank() OVER (ORDER BY units_sold ASC, revenue ASC NULLS LAST) AS worst
  FROM s15_g),
s15_u AS (
  SELECT 'best_selling' AS segment, best AS rank, * FROM s15_r WHERE best <= 10
  UNION ALL
  SELECT 'worst_selling', worst, * FROM s15_r WHERE worst <= 10),
s15_result AS (
SELECT segment, CAST(rank AS INTEGER) AS rank, product_id, category_name, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_price
FROM s15_u ORDER BY segment, rank)
, s16_g AS (
  SELECT category_name, sum(price) AS revenue, sum(freight_value) AS freight_value,
         sum(price - freight_value) AS margin_proxy
  FROM enriched WHERE is_commercial_order GROUP BY category_name),
s16_result AS (
SELECT category_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(freight_value AS DECIMAL(22,2)) AS freight_value,
       CAST(margin_proxy AS DECIMAL(23,2)) AS margin_proxy,
       CAST(CASE WHEN revenue <> 0 THEN
         CAST(sign(margin_proxy) * sign(revenue) *
              ((2 * abs(CAST(margin_proxy * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.0001
       END AS DECIMAL(12,4)) AS margin_proxy_rate
FROM s16_g ORDER BY margin_proxy DESC NULLS FIRST)
, s17_g AS (
  SELECT customer_state, count(delivery_days) AS dn, sum(delivery_days) AS ds,
         count(*) FILTER (WHERE is_delayed) AS delayed
  FROM commercial GROUP BY customer_state),
s17_result AS (
SELECT customer_state, CAST(dn AS BIGINT) AS delivered_orders,
       CAST(CASE WHEN dn > 0 THEN CAST(sign(ds) * ((2 * abs(ds) * 100 + dn) // (2 * dn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_delivery_days,
       CAST(delayed AS BIGINT) AS delayed_orders,
       CAST(CASE WHEN dn > 0 THEN CAST((2 * delayed * 10000 + dn) // (2 * dn) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS delayed_rate
FROM s17_g ORDER BY delayed_rate DESC NULLS LAST)
, s18_b AS (
  SELECT CASE WHEN delivery_days <= 3 THEN '00-03 days' WHEN delivery_days <= 7 THEN '04-07 days'
              WHEN delivery_days <= 14 THEN '08-14 days' WHEN delivery_days <= 30 THEN '15-30 days'
              ELSE '31+ days' END AS delivery_bucket, avg_review_score
  FROM summary WHERE delivery_days IS NOT NULL AND avg_review_score IS NOT NULL),
s18_g AS (
  SELECT delivery_bucket, count(*) AS n, CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss,
         count(*) FILTER (WHERE avg_review_score <= 2) AS neg
  FROM s18_b GROUP BY delivery_bucket),
s18_result AS (
SELECT delivery_bucket, CAST(n AS BIGINT) AS reviewed_orders,
       CAST(CAST(sign(ss) * ((2 * abs(ss) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_review_score,
       CAST(neg AS BIGINT) AS negative_reviews
FROM s18_g ORDER BY delivery_bucket)
, s19_per AS (
  SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn,
         count(*) FILTER (WHERE review_score <= 2) AS neg
  FROM revs GROUP BY order_id),
s19_g AS (
  SELECT e.category_name, count(DISTINCT e.order_id) AS reviewed, sum(p.ss) AS ss, sum(p.sn) AS sn,
         sum(p.neg) AS neg
  FROM enriched e JOIN s19_per p ON e.order_id = p.order_id
  WHERE e.is_commercial_order GROUP BY e.category_name),
s19_result AS (
SELECT category_name, CAST(reviewed AS BIGINT) AS reviewed_orders,
       CAST(CASE WHEN sn > 0 THEN CAST(sign(ss) * ((2 * abs(ss) * 100 + sn) // (2 * sn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_review_score,
       CAST(neg AS BIGINT) AS negative_reviews
FROM s19_g ORDER BY average_review_score NULLS LAST)
, s20_b AS (
  SELECT CASE WHEN is_delayed THEN 'delayed_delivery' WHEN delivery_days > 14 THEN 'long_delivery'
              WHEN revenue >= 500 THEN 'high_value_order' WHEN items_count >= 3 THEN 'large_basket'
              ELSE 'other' END AS possible_reason, avg_review_score
  FROM summary WHERE avg_review_score <= 2),
s20_g AS (
  SELECT possible_reason, count(*) AS n, CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss
  FROM s20_b GROUP BY possible_reason),
s20_result AS (
SELECT possible_reason, CAST(n AS BIGINT) AS negative_orders,
       CAST(CAST(sign(ss) * ((2 * abs(ss) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_review_score
FROM s20_g ORDER BY negative_orders DESC)
, s21_g AS (
  SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
         sum(payment_value) AS payment_value
  FROM pays GROUP BY payment_type),
s21_t AS (SELECT CAST(sum(payment_value) * 100 AS HUGEINT) AS total FROM s21_g),
s21_result AS (
SELECT payment_type, CAST(payment_rows AS BIGINT) AS payment_rows, CAST(orders AS BIGINT) AS orders,
       CAST(payment_value AS DECIMAL(22,2)) AS payment_value,
       CAST(CASE WHEN s21_t.total <> 0 THEN
         CAST(sign(payment_value) * sign(s21_t.total) *
              ((2 * abs(CAST(payment_value * 100 AS HUGEINT)) * 10000 + abs(s21_t.total)) // (2 * abs(s21_t.total)))
              AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS payment_value_share,
       CAST(rank() OVER (ORDER BY payment_value DESC NULLS FIRST) AS INTEGER) AS payment_rank
FROM s21_g, s21_t ORDER BY payment_value DESC NULLS FIRST)
, s22_g AS (
  SELECT payment_installments, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
         sum(payment_value) AS payment_value, CAST(sum(payment_value) * 100 AS HUGEINT) AS pc,
         count(payment_value) AS pn
  FROM pays GROUP BY payment_installments),
s22_result AS (
SELECT payment_installments, CAST(payment_rows AS BIGINT) AS payment_rows, CAST(orders AS BIGINT) AS orders,
       CAST(payment_value AS DECIMAL(22,2)) AS payment_value,
       CAST(CASE WHEN pn > 0 THEN CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_payment_value
FROM s22_g ORDER BY payment_installments NULLS LAST)
SELECT 'dq_missing_values' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s00_result
UNION ALL
SELECT 'dq_duplicate_keys' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s01_result
UNION ALL
SELECT 'dq_invalid_amounts' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s02_result
UNION ALL
SELECT 'dq_date_anomalies' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s03_result
UNION ALL
SELECT 'dq_orphans' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s04_result
UNION ALL
SELECT 'dq_untranslated_categories' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s05_result
UNION ALL
SELECT 'kpi_summary' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s06_result
UNION ALL
SELECT 'monthly_revenue_trend' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s07_result
UNION ALL
SELECT 'revenue_by_category' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s08_result
UNION ALL
SELECT 'revenue_by_state' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s09_result
UNION ALL
SELECT 'top_sellers' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s10_result
UNION ALL
SELECT 'repeat_customer_summary' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s11_result
UNION ALL
SELECT 'top_customers' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s12_result
UNION ALL
SELECT 'cohort_retention' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s13_result
UNION ALL
SELECT 'basket_size_by_month' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s14_result
UNION ALL
SELECT 'best_worst_products' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s15_result
UNION ALL
SELECT 'category_margin_proxy' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s16_result
UNION ALL
SELECT 'delivery_by_state' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s17_result
UNION ALL
SELECT 'delivery_vs_review' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s18_result
UNION ALL
SELECT 'review_by_category' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s19_result
UNION ALL
SELECT 'negative_review_reasons' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s20_result
UNION ALL
SELECT 'payment_type_mix' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s21_result
UNION ALL
SELECT 'installment_profile' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM s22_result
