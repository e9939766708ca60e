-- Checks of the corrected report for 2023-04-10: grain, stamps, no NULL sales, and total units
-- against the day's qualifying orders that have a kept payment line and a product with a stock row.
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
    END AS business_date FROM shop_orders
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
     d AS (SELECT order_id,
                  sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS usd
           FROM order_detail WHERE user_id IS NOT NULL AND total IS NOT NULL GROUP BY order_id),
     r AS (SELECT o.product_id, p.Make, p.Model, p.Category, i.quantity AS stock,
                  CAST(sum(o.quantity) AS BIGINT) AS Sales, '2023' AS year, '04' AS month, '10' AS day
           FROM o JOIN d ON d.order_id = o.id JOIN product p ON p.id = o.product_id
           JOIN inventory i ON i.id = p.inventory_id
           WHERE o.business_date = DATE '2023-04-10'
           GROUP BY o.product_id, p.Make, p.Model, p.Category, i.quantity),
     grain AS (SELECT coalesce(sum(n), 0) AS failures FROM (
                 SELECT count(*) AS n FROM r GROUP BY product_id, Make, Model, Category, stock HAVING count(*) > 1) g),
     expected AS (SELECT coalesce(sum(quantity), 0) AS units FROM o
                  WHERE business_date = DATE '2023-04-10'
                    AND id IN (SELECT order_id FROM d)
                    AND product_id IN (SELECT p.id FROM product p JOIN inventory i ON i.id = p.inventory_id)),
     checks AS (
       SELECT 'grain' AS check_name, (SELECT failures FROM grain) AS failures
       UNION ALL SELECT 'stamp', (SELECT count(*) FROM r WHERE NOT (year = '2023' AND month = '04' AND day = '10'))
       UNION ALL SELECT 'no_null_sales', (SELECT count(*) FROM r WHERE Sales IS NULL)
       UNION ALL SELECT 'sales_total', CASE WHEN (SELECT units FROM expected) = (SELECT coalesce(sum(Sales), 0) FROM r)
                                            THEN 0 ELSE 1 END)
SELECT check_name, failures = 0 AS passed, CAST(failures AS BIGINT) AS failures FROM checks
