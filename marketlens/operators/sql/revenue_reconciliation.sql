, k AS (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) AS v FROM commercial),
r AS (
  SELECT 'kpi_summary' AS source, (SELECT v FROM k) AS revenue
  UNION ALL SELECT 'monthly_revenue_trend',
         CAST(COALESCE((SELECT sum(revenue) FROM commercial WHERE order_month IS NOT NULL), 0) AS DECIMAL(22,2))
  UNION ALL SELECT 'revenue_by_category', CAST((SELECT sum(price) FROM enriched WHERE is_commercial_order) AS DECIMAL(22,2))
  UNION ALL SELECT 'revenue_by_state', CAST((SELECT sum(price) FROM enriched WHERE is_commercial_order) AS DECIMAL(22,2))
  UNION ALL SELECT 'category_margin_proxy', CAST((SELECT sum(price) FROM enriched WHERE is_commercial_order) AS DECIMAL(22,2))
  UNION ALL SELECT 'slice_kpis', CAST(COALESCE((SELECT sum(revenue) FROM morders), 0) AS DECIMAL(22,2)))
SELECT source, revenue, revenue = (SELECT v FROM k) AS agrees FROM r
