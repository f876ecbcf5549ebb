SELECT p.order_id, m.month,
       CASE WHEN p.payment_type IS NULL OR p.payment_type = '' THEN 'unknown' ELSE p.payment_type END AS payment_type,
       COALESCE(p.payment_installments, 0) AS installments,
       CAST(COALESCE(p.payment_value, 0) AS DECIMAL(12,2)) AS payment_value
FROM pays p JOIN morders m ON p.order_id = m.order_id
