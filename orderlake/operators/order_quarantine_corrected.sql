-- Order rows the corrected cleaning removes, with the first failing rule.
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
)
SELECT id, product_id, quantity, created_at, year, month, day,
  CASE WHEN product_id IS NULL THEN 'missing_product_id'
       WHEN quantity IS NULL THEN 'missing_quantity'
       WHEN created_at IS NULL THEN 'missing_created_at'
       ELSE 'bad_created_at' END AS reason
FROM o
WHERE product_id IS NULL OR quantity IS NULL OR created_at IS NULL OR business_date IS NULL
