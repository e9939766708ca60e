-- Compatible and corrected report groups for 2023-04-10 side by side (full outer, NULLs match).
WITH o AS (SELECT *, CASE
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
    END AS business_date FROM shop_orders),
c AS (SELECT o.product_id, p.Make, p.Model, p.Category, i.quantity AS stock,
             CAST(sum(o.quantity) AS BIGINT) AS compat_sales,
             CAST(sum(CASE WHEN d.unit = 'VND' THEN d.total * 40 ELSE d.total END) AS BIGINT) AS compat_revenue
      FROM o JOIN order_detail d ON d.order_id = o.product_id
      JOIN product p ON p.id = o.product_id JOIN inventory i ON i.id = p.inventory_id
      WHERE o.id IS NOT NULL AND o.product_id IS NOT NULL AND o.quantity IS NOT NULL AND o.created_at IS NOT NULL
        AND o.business_date = DATE '2023-04-10'
      GROUP BY 1, 2, 3, 4, 5),
d AS (SELECT order_id,
             sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS usd
      FROM order_detail WHERE user_id IS NOT NULL AND total IS NOT NULL GROUP BY order_id),
k AS (SELECT o.product_id, p.Make, p.Model, p.Category, i.quantity AS stock,
             CAST(sum(o.quantity) AS BIGINT) AS corrected_sales,
             CAST(sum(d.usd) AS DECIMAL(28, 2)) AS corrected_revenue
      FROM o JOIN d ON d.order_id = o.id
      JOIN product p ON p.id = o.product_id JOIN inventory i ON i.id = p.inventory_id
      WHERE o.product_id IS NOT NULL AND o.quantity IS NOT NULL AND o.business_date = DATE '2023-04-10'
      GROUP BY 1, 2, 3, 4, 5)
SELECT coalesce(c.product_id, k.product_id) AS product_id, coalesce(c.Make, k.Make) AS Make,
       coalesce(c.Model, k.Model) AS Model, coalesce(c.Category, k.Category) AS Category,
       coalesce(c.stock, k.stock) AS stock, c.compat_sales, k.corrected_sales, c.compat_revenue, k.corrected_revenue
FROM c FULL OUTER JOIN k
  ON c.product_id IS NOT DISTINCT FROM k.product_id AND c.Make IS NOT DISTINCT FROM k.Make
 AND c.Model IS NOT DISTINCT FROM k.Model AND c.Category IS NOT DISTINCT FROM k.Category
 AND c.stock IS NOT DISTINCT FROM k.stock
