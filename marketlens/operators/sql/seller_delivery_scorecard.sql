, sold AS (SELECT DISTINCT order_id, seller_id FROM enriched WHERE is_commercial_order),
s AS (
  SELECT seller_id, count(delivery_days) AS delivered, count(*) FILTER (WHERE delivery_days IS NOT NULL AND is_delayed) AS late,
         CAST(sum(avg_review_score) * 100 AS BIGINT) AS hundredths, count(avg_review_score) AS reviewed
  FROM sold JOIN summary USING (order_id) GROUP BY seller_id),
r AS (
  SELECT seller_id, delivered, late,
         CASE WHEN delivered > 0 THEN CAST((20000 * late + delivered) // (2 * delivered) * 0.0001 AS DECIMAL(12,4)) END AS late_rate,
         CASE WHEN reviewed > 0 THEN CAST((2 * hundredths + reviewed) // (2 * reviewed) * 0.01 AS DECIMAL(12,2)) END AS score
  FROM s)
SELECT seller_id, delivered AS delivered_orders, late AS delayed_orders, late_rate AS delayed_rate, score AS average_review_score,
       CAST(rank() OVER (ORDER BY late_rate NULLS LAST, score DESC NULLS LAST) AS INTEGER) AS service_rank
FROM r
