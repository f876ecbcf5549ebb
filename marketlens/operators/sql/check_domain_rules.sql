SELECT 'chk_customers_state' AS rule, CAST(count(*) FILTER (WHERE NOT regexp_full_match(customer_state, '[A-Z]{2}')) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'chk_sellers_state', CAST(count(*) FILTER (WHERE NOT regexp_full_match(seller_state, '[A-Z]{2}')) AS BIGINT) FROM sellers
UNION ALL
SELECT 'chk_orders_status', CAST(count(*) FILTER (WHERE NOT (order_status IN ('created','approved','invoiced','processing','shipped','delivered','canceled','unavailable'))) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'chk_order_items_values', CAST(count(*) FILTER (WHERE NOT (order_item_id >= 1 AND price >= 0 AND freight_value >= 0)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'chk_order_payments_values', CAST(count(*) FILTER (WHERE NOT (payment_sequential >= 1 AND payment_installments >= 0 AND payment_value >= 0)) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'chk_order_payments_type', CAST(count(*) FILTER (WHERE NOT (payment_type IN ('boleto','credit_card','debit_card','voucher','not_defined'))) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'chk_order_reviews_score', CAST(count(*) FILTER (WHERE NOT (review_score BETWEEN 1 AND 5)) AS BIGINT) FROM order_reviews
