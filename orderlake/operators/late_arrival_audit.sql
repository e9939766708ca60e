-- Distinct orders with a readable date, by business date and days between it and the load date.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     d AS (SELECT CASE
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
    END AS business_date,
                  make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date
           FROM o)
SELECT business_date, CAST(load_date - business_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS orders
FROM d WHERE business_date IS NOT NULL GROUP BY 1, 2
