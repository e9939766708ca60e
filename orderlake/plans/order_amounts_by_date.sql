-- Readable orders with the number and dollar sum of their valid payment lines.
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
    END AS business_date FROM shop_orders WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
     d AS (SELECT order_id, count(*) AS lines,
                  sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS amount
           FROM order_detail WHERE user_id IS NOT NULL AND total IS NOT NULL GROUP BY order_id)
SELECT o.id AS order_id, product_id, quantity, business_date, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(amount AS DECIMAL(32, 2)) AS amount
FROM o LEFT JOIN d ON d.order_id = o.id WHERE business_date IS NOT NULL
