-- Each order's creation date read as a real date under the four accepted spellings, else NULL.
SELECT id, created_at,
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
  END AS created_date
FROM shop_orders
