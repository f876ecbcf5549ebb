, zips AS (
  SELECT zip, avg(CAST(lat AS DOUBLE)) AS lat, avg(CAST(lng AS DOUBLE)) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
  WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -32 AND zip IS NOT NULL GROUP BY zip),
far AS (
  SELECT e.seller_state, e.customer_state, e.freight_value, m.delivery_days,
         2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
  FROM enriched e JOIN summary m USING (order_id) JOIN ord o USING (order_id) JOIN cust c ON c.customer_id = o.customer_id
  JOIN sel s ON s.seller_id = e.seller_id
  LEFT JOIN zips a ON a.zip = s.seller_zip_code_prefix LEFT JOIN zips b ON b.zip = c.customer_zip_code_prefix
  WHERE e.is_commercial_order)
SELECT seller_state, customer_state, count(*) AS items, count(km) AS located_items, avg(km) AS average_distance_km,
       CASE WHEN count(freight_value) > 0 THEN CAST(sign(sum(freight_value)) * ((2 * CAST(abs(sum(freight_value)) * 100 AS HUGEINT)
         + count(freight_value)) // (2 * count(freight_value))) * 0.01 AS DECIMAL(12,2)) END AS average_freight,
       CASE WHEN count(delivery_days) > 0 THEN CAST(sign(sum(delivery_days)) * ((200 * abs(sum(delivery_days)) + count(delivery_days))
         // (2 * count(delivery_days))) * 0.01 AS DECIMAL(12,2)) END AS average_delivery_days
FROM far GROUP BY seller_state, customer_state
