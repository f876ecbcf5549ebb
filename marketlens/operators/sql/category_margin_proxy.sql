, g AS (
  SELECT category_name, sum(price) AS revenue, sum(freight_value) AS freight_value,
         sum(price - freight_value) AS margin_proxy
  FROM enriched WHERE is_commercial_order GROUP BY category_name)
SELECT category_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(freight_value AS DECIMAL(22,2)) AS freight_value,
       CAST(margin_proxy AS DECIMAL(23,2)) AS margin_proxy,
       CAST(CASE WHEN revenue <> 0 THEN
         CAST(sign(margin_proxy) * sign(revenue) *
              ((2 * abs(CAST(margin_proxy * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.0001
       END AS DECIMAL(12,4)) AS margin_proxy_rate
FROM g ORDER BY margin_proxy DESC NULLS FIRST
