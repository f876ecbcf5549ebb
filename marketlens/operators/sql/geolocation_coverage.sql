-- standalone
WITH points AS (
  SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
  WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
p AS (
  SELECT zip, count(*) FILTER (WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -32) AS inside, count(*) AS n FROM points GROUP BY zip),
c AS (SELECT customer_zip_code_prefix AS zip, count(DISTINCT customer_id) AS n FROM customers WHERE zip IS NOT NULL GROUP BY 1),
s AS (SELECT seller_zip_code_prefix AS zip, count(DISTINCT seller_id) AS n FROM sellers WHERE zip IS NOT NULL GROUP BY 1),
zips AS (SELECT zip FROM p UNION SELECT zip FROM c UNION SELECT zip FROM s)
SELECT z.zip AS zip_prefix, coalesce(c.n, 0) AS customers, coalesce(s.n, 0) AS sellers, coalesce(p.inside, 0) AS points_inside,
       coalesce(p.n - p.inside, 0) AS points_outside
FROM zips z LEFT JOIN p ON p.zip IS NOT DISTINCT FROM z.zip LEFT JOIN c ON c.zip = z.zip LEFT JOIN s ON s.zip = z.zip
WHERE coalesce(p.n - p.inside, 0) > 0 OR (coalesce(c.n, 0) + coalesce(s.n, 0) > 0 AND coalesce(p.inside, 0) = 0)
