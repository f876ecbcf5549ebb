SELECT *,
       COALESCE(order_purchase_timestamp IS NOT NULL
                AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp)
                AND (order_estimated_delivery_date IS NULL
                     OR CAST(order_estimated_delivery_date AS DATE) >= CAST(order_purchase_timestamp AS DATE)), false) AS is_valid
FROM shop_orders
