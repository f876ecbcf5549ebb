, b AS (
  SELECT CASE WHEN is_delayed THEN 'delayed_delivery' WHEN delivery_days > 14 THEN 'long_delivery'
              WHEN revenue >= 500 THEN 'high_value_order' WHEN items_count >= 3 THEN 'large_basket'
              ELSE 'other' END AS possible_reason, avg_review_score
  FROM summary WHERE avg_review_score <= 2),
g AS (
  SELECT possible_reason, count(*) AS n, CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss
  FROM b GROUP BY possible_reason)
SELECT possible_reason, CAST(n AS BIGINT) AS negative_orders,
       CAST(CAST(sign(ss) * ((2 * abs(ss) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_review_score
FROM g ORDER BY negative_orders DESC
