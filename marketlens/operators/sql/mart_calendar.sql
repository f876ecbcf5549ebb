, b AS (
  SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo, CAST(max(order_purchase_timestamp) AS DATE) AS hi
  FROM shop_orders),
s AS (
  SELECT CAST(g AS DATE) AS m, b.lo, b.hi
  FROM b, generate_series(CAST(date_trunc('month', b.lo) AS TIMESTAMP),
                          CAST(date_trunc('month', b.hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g))
SELECT CAST(row_number() OVER (ORDER BY m) - 1 AS INTEGER) AS month_idx, strftime(m, '%Y-%m') AS month,
       lo AS period_start, hi AS period_end
FROM s
