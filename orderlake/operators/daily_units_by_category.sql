-- Units and order rows per business date and normalised category of the latest product row.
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
    END AS business_date FROM (SELECT DISTINCT * FROM shop_orders) s
           WHERE quantity IS NOT NULL),
     p AS (SELECT id, Category FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC,
                    Category DESC NULLS LAST) AS rn FROM product) t WHERE rn = 1)
SELECT o.business_date, coalesce(lower(trim(p.Category)), 'unknown') AS category,
       CAST(sum(o.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS orders
FROM o LEFT JOIN p ON p.id = o.product_id
WHERE o.business_date IS NOT NULL GROUP BY 1, 2
