, b AS (
  SELECT CASE WHEN delivery_days <= 3 THEN '00-03 days' WHEN delivery_days <= 7 THEN '04-07 days'
              WHEN delivery_days <= 14 THEN '08-14 days' WHEN delivery_days <= 30 THEN '15-30 days'
              ELSE '31+ days' END AS delivery_bucket, avg_review_score
  FROM summary WHERE delivery_days IS NOT NULL AND avg_review_score IS NOT NULL),
g AS (
  SELECT delivery_bucket, count(*) AS n, CAST(sum(avg_review_score) * 100 AS HUGEINT) AS ss,
         count(*) FILTER (WHERE avg_review_score <= 2) AS neg
  FROM b GROUP BY delivery_bucket)
SELECT delivery_bucket, CAST(n AS BIGINT) AS reviewed_orders,
       CAST(CAST(sign(ss) * ((2 * abs(ss) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_review_score,
       CAST(neg AS BIGINT) AS negative_reviews
FROM g ORDER BY delivery_bucket
