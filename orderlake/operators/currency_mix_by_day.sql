-- Payment lines and totals per business date (earliest readable date of the order) and unit.
WITH o AS (SELECT id, min(CASE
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
    END) AS business_date FROM (SELECT DISTINCT * FROM shop_orders) s
           GROUP BY id HAVING min(CASE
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
    END) IS NOT NULL),
     d AS (SELECT DISTINCT * FROM order_detail)
SELECT o.business_date, d.unit, CAST(count(*) AS BIGINT) AS lines, CAST(sum(d.total) AS BIGINT) AS total
FROM d JOIN o ON o.id = d.order_id GROUP BY 1, 2
