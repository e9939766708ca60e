-- One row per order id: the earliest load, ties by the smallest product_id, quantity, created_at.
SELECT id, product_id, quantity, created_at, year, month, day FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY year, month, day,
           product_id NULLS FIRST, quantity NULLS FIRST, created_at NULLS FIRST) AS rn
  FROM shop_orders) t
WHERE rn = 1
