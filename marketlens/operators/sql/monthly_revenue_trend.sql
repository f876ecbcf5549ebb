, m AS (
  SELECT order_month, count(*) AS orders, sum(revenue) AS revenue,
         CAST(sum(revenue) * 100 AS HUGEINT) AS rc
  FROM commercial WHERE order_month IS NOT NULL GROUP BY order_month),
cal AS (
  SELECT CAST(g AS DATE) AS order_month
  FROM (SELECT min(order_month) AS lo, max(order_month) AS hi FROM m) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g)),
f AS (
  SELECT cal.order_month, CAST(COALESCE(m.orders, 0) AS BIGINT) AS orders,
         CAST(COALESCE(m.revenue, 0) AS DECIMAL(22,2)) AS revenue,
         CAST(COALESCE(CAST(sign(m.rc) * ((2 * abs(m.rc) + m.orders) // (2 * m.orders)) AS DECIMAL(38,0)) * 0.01, 0)
              AS DECIMAL(12,2)) AS average_order_value
  FROM cal LEFT JOIN m ON cal.order_month = m.order_month
  UNION ALL
  SELECT NULL, 0, CAST(0 AS DECIMAL(22,2)), CAST(0 AS DECIMAL(12,2)) WHERE NOT EXISTS (SELECT 1 FROM m)),
w AS (
  SELECT *, lag(revenue) OVER (ORDER BY order_month) AS previous_month_revenue,
            lead(revenue) OVER (ORDER BY order_month) AS next_month_revenue
  FROM f)
SELECT order_month, orders, revenue, average_order_value, previous_month_revenue, next_month_revenue,
       CAST(revenue - previous_month_revenue AS DECIMAL(23,2)) AS revenue_mom_change,
       CASE WHEN previous_month_revenue IS NULL THEN 'first_month'
            WHEN revenue > previous_month_revenue THEN 'growth'
            WHEN revenue < previous_month_revenue THEN 'decline' ELSE 'flat' END AS revenue_trend
FROM w ORDER BY order_month
