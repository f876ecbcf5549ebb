, per AS (
  SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn,
         count(*) FILTER (WHERE review_score <= 2) AS neg
  FROM revs GROUP BY order_id),
g AS (
  SELECT e.category_name, count(DISTINCT e.order_id) AS reviewed, sum(p.ss) AS ss, sum(p.sn) AS sn,
         sum(p.neg) AS neg
  FROM enriched e JOIN per p ON e.order_id = p.order_id
  WHERE e.is_commercial_order GROUP BY e.category_name)
SELECT category_name, CAST(reviewed AS BIGINT) AS reviewed_orders,
       CAST(CASE WHEN sn > 0 THEN CAST(sign(ss) * ((2 * abs(ss) * 100 + sn) // (2 * sn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_review_score,
       CAST(neg AS BIGINT) AS negative_reviews
FROM g ORDER BY average_review_score NULLS LAST
