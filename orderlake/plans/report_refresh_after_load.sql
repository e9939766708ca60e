-- The report after the load of 2023-04-11, of the business dates whose rows that load changes.
WITH before AS (WITH o AS (SELECT *, CASE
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
           WHERE year || month || day < '20230411' AND product_id IS NOT NULL AND quantity IS NOT NULL),
     d AS (SELECT order_id,
                  sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS usd
           FROM order_detail WHERE year || month || day < '20230411' AND user_id IS NOT NULL AND total IS NOT NULL GROUP BY order_id)
SELECT o.business_date, o.product_id, p.Make, p.Model, p.Category,
       CAST(sum(o.quantity) AS BIGINT) AS Sales,
       CAST(sum(d.usd) AS DECIMAL(28, 2)) AS Revenue,
       CAST(i.quantity - sum(o.quantity) AS BIGINT) AS LeftOver
FROM o JOIN d ON d.order_id = o.id
JOIN (FROM product WHERE year || month || day < '20230411') p ON p.id = o.product_id
JOIN (FROM inventory WHERE year || month || day < '20230411') i ON i.id = p.inventory_id
WHERE o.business_date IS NOT NULL
GROUP BY o.business_date, o.product_id, p.Make, p.Model, p.Category, i.quantity),
     after AS (WITH o AS (SELECT *, CASE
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
           WHERE year || month || day <= '20230411' AND product_id IS NOT NULL AND quantity IS NOT NULL),
     d AS (SELECT order_id,
                  sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS usd
           FROM order_detail WHERE year || month || day <= '20230411' AND user_id IS NOT NULL AND total IS NOT NULL GROUP BY order_id)
SELECT o.business_date, o.product_id, p.Make, p.Model, p.Category,
       CAST(sum(o.quantity) AS BIGINT) AS Sales,
       CAST(sum(d.usd) AS DECIMAL(28, 2)) AS Revenue,
       CAST(i.quantity - sum(o.quantity) AS BIGINT) AS LeftOver
FROM o JOIN d ON d.order_id = o.id
JOIN (FROM product WHERE year || month || day <= '20230411') p ON p.id = o.product_id
JOIN (FROM inventory WHERE year || month || day <= '20230411') i ON i.id = p.inventory_id
WHERE o.business_date IS NOT NULL
GROUP BY o.business_date, o.product_id, p.Make, p.Model, p.Category, i.quantity),
     changed AS ((FROM after EXCEPT ALL FROM before) UNION ALL (FROM before EXCEPT ALL FROM after))
FROM after WHERE business_date IN (SELECT business_date FROM changed)
