, g AS (
  SELECT customer_state, count(delivery_days) AS dn, sum(delivery_days) AS ds,
         count(*) FILTER (WHERE is_delayed) AS delayed
  FROM commercial GROUP BY customer_state)
SELECT customer_state, CAST(dn AS BIGINT) AS delivered_orders,
       CAST(CASE WHEN dn > 0 THEN CAST(sign(ds) * ((2 * abs(ds) * 100 + dn) // (2 * dn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS average_delivery_days,
       CAST(delayed AS BIGINT) AS delayed_orders,
       CAST(CASE WHEN dn > 0 THEN CAST((2 * delayed * 10000 + dn) // (2 * dn) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(12,4)) AS delayed_rate
FROM g ORDER BY delayed_rate DESC NULLS LAST
