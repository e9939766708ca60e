-- Order rows per load date by first failing corrected rule ('ok' when none), with shares.
WITH r AS (SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date,
                  CASE WHEN product_id IS NULL THEN 'missing_product_id'
                       WHEN quantity IS NULL THEN 'missing_quantity'
                       WHEN created_at IS NULL THEN 'missing_created_at'
                       WHEN (CASE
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
    END) IS NULL THEN 'bad_created_at' ELSE 'ok' END AS reason
           FROM shop_orders),
     c AS (SELECT load_date, reason, count(*) AS rows FROM r GROUP BY 1, 2)
SELECT load_date, reason, CAST(rows AS BIGINT) AS rows,
       CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY load_date) AS share
FROM c
