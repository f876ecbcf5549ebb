SELECT CAST(min(order_purchase_timestamp) AS DATE) AS period_start,
       CAST(max(order_purchase_timestamp) AS DATE) AS period_end, 'BRL' AS currency,
       (SELECT CAST(count(*) AS BIGINT) FROM morders) AS orders,
       (SELECT CAST(count(*) AS BIGINT) FROM mitems WHERE order_id IN (SELECT order_id FROM morders)) AS items,
       (SELECT CAST(count(*) AS BIGINT) FROM pays WHERE order_id IN (SELECT order_id FROM morders)) AS payments
FROM shop_orders
