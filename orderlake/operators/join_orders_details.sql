-- The sale day's complete orders paired with every payment line whose order_id is their product id.
SELECT o.id, o.product_id, o.quantity, d.id AS d_id, d.order_id AS d_order_id, d.total AS d_total, d.unit AS d_unit
FROM shop_orders o JOIN order_detail d ON d.order_id = o.product_id
WHERE o.id IS NOT NULL AND o.product_id IS NOT NULL AND o.quantity IS NOT NULL AND o.created_at IS NOT NULL
  AND o.year IS NOT NULL AND o.month IS NOT NULL AND o.day IS NOT NULL
  AND (CASE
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
    END) = DATE '2023-04-10'
