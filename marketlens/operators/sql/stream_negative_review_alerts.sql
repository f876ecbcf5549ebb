SELECT r.review_id, r.order_id, r.review_score,
       CASE WHEN s.is_delayed THEN 'delayed_delivery' WHEN s.delivery_days > 14 THEN 'long_delivery'
            WHEN s.revenue >= 500 THEN 'high_value_order' WHEN s.items_count >= 3 THEN 'large_basket'
            ELSE 'other' END AS possible_reason
FROM revs r JOIN summary s ON r.order_id = s.order_id
WHERE r.review_score <= 2
