, ids AS (SELECT DISTINCT seller_id FROM mitems),
s AS (SELECT DISTINCT seller_id, seller_state, seller_city FROM sellers)
SELECT CAST(row_number() OVER (ORDER BY ids.seller_id NULLS FIRST) - 1 AS INTEGER) AS seller_idx,
       ids.seller_id AS id,
       CASE WHEN s.seller_id IS NULL THEN 'NA' ELSE s.seller_state END AS state,
       CASE WHEN s.seller_id IS NULL THEN 'unknown' ELSE s.seller_city END AS city
FROM ids LEFT JOIN s ON ids.seller_id = s.seller_id
