, c AS (SELECT DISTINCT order_id, category_name FROM enriched WHERE is_commercial_order),
t AS (
  SELECT category_name, count(DISTINCT order_id) AS orders, count(*) AS payment_rows, sum(payment_installments) AS si, count(payment_installments) AS ni,
         CAST(coalesce(sum(payment_value), 0) * 100 AS BIGINT) AS cents,
         CAST(coalesce(sum(payment_value) FILTER (WHERE payment_type = 'credit_card'), 0) * 100 AS BIGINT) AS card
  FROM c JOIN pays USING (order_id) GROUP BY category_name)
SELECT category_name, orders, payment_rows,
       CASE WHEN ni > 0 THEN CAST((200 * si + ni) // (2 * ni) * 0.01 AS DECIMAL(12,2)) END AS average_installments,
       CASE WHEN cents <> 0 THEN CAST((20000 * card + cents) // (2 * cents) * 0.0001 AS DECIMAL(12,4)) END AS credit_card_share
FROM t
