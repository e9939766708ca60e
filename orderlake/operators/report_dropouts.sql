-- Readable orders by business date and by the first look-up of the report that fails.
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
    END AS business_date FROM shop_orders WHERE product_id IS NOT NULL AND quantity IS NOT NULL)
SELECT business_date,
       CASE WHEN id NOT IN (SELECT order_id FROM order_detail
                            WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND total IS NOT NULL) THEN 'no_payment'
            WHEN product_id NOT IN (SELECT id FROM product) THEN 'unknown_product'
            WHEN product_id NOT IN (SELECT p.id FROM product p JOIN inventory i ON i.id = p.inventory_id) THEN 'no_stock'
            ELSE 'reported' END AS fate,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units
FROM o WHERE business_date IS NOT NULL GROUP BY ALL
