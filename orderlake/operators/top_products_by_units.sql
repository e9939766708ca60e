-- The ten products with the most units over all readable business dates, with latest labels.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     per AS (SELECT product_id, sum(quantity) AS units, count(DISTINCT id) AS orders FROM o
             WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND (CASE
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
    END) IS NOT NULL
             GROUP BY product_id),
     top AS (SELECT *, row_number() OVER (ORDER BY units DESC, product_id) AS rank FROM per),
     p AS (SELECT id, Make, Model FROM (
             SELECT id, Make, Model, row_number() OVER (PARTITION BY id
                    ORDER BY year DESC, month DESC, day DESC, Make DESC NULLS LAST, Model DESC NULLS LAST) AS rn
             FROM product) t WHERE rn = 1)
SELECT CAST(rank AS INTEGER) AS rank, product_id, p.Make, p.Model, CAST(units AS BIGINT) AS units,
       CAST(orders AS BIGINT) AS orders
FROM top LEFT JOIN p ON p.id = top.product_id WHERE rank <= 10
