, p AS (
  SELECT CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = ''
              THEN 'unknown' ELSE product_category_name END AS product_category_name
  FROM products)
SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS products_count
FROM p LEFT JOIN cats k ON p.product_category_name = k.product_category_name
WHERE k.product_category_name_english IS NULL OR k.product_category_name_english = p.product_category_name
GROUP BY p.product_category_name ORDER BY products_count DESC
