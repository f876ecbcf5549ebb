SELECT
  CAST(count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS BIGINT) AS approved_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS BIGINT) AS carrier_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) AS delivered_before_purchase,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS delayed_orders
FROM shop_orders
