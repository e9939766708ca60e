-- The historical daily report for 2023-04-10: twenty groups by revenue, stamped with the date.
-- Orders with no NULL column whose date reads as the run date; payment lines joined on
-- order_id = product_id; VND amounts times 40.
WITH o AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        OR regexp_full_match(created_at, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
      THEN TRY(make_date(CAST(split_part(translate(created_at, '/', '-'), '-', 1) AS INT),
                         CAST(split_part(translate(created_at, '/', '-'), '-', 2) AS INT),
                         CAST(split_part(translate(created_at, '/', '-'), '-', 3) AS INT)))
      WHEN regexp_full_match(created_at, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        OR regexp_full_match(created_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN TRY(make_date(CAST(split_part(translate(created_at, '/', '-'), '-', 3) AS INT),
                         CAST(split_part(translate(created_at, '/', '-'), '-', 2) AS INT),
                         CAST(split_part(translate(created_at, '/', '-'), '-', 1) AS INT)))
    END AS business_date
  FROM shop_orders
  WHERE id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND created_at IS NOT NULL
),
g AS (
  SELECT o.product_id, p.Make, p.Model, p.Category, i.quantity AS inv_quantity,
         CAST(sum(o.quantity) AS BIGINT) AS Sales,
         CAST(sum(CASE WHEN d.unit = 'VND' THEN d.total * 40 ELSE d.total END) AS BIGINT) AS Revenue
  FROM o
  JOIN order_detail d ON d.order_id = o.product_id
  JOIN product p ON p.id = o.product_id
  JOIN inventory i ON i.id = p.inventory_id
  WHERE o.business_date = DATE '2023-04-10'
  GROUP BY o.product_id, p.Make, p.Model, p.Category, i.quantity
)
SELECT Make, Model, Category, Sales, Revenue, CAST(inv_quantity - Sales AS BIGINT) AS LeftOver,
       '2023' AS year, '04' AS month, '10' AS day
FROM g
ORDER BY Revenue DESC NULLS LAST, product_id, Make NULLS FIRST, Model NULLS FIRST, Category NULLS FIRST,
         inv_quantity NULLS FIRST
LIMIT 20
