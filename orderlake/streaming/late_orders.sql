-- Orders more than a week older than the latest business date that earlier loads had reached.
WITH o AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date,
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
    END AS business_date FROM shop_orders)
SELECT * FROM (SELECT id, business_date, load_date,
                      CAST((SELECT max(e.business_date) FROM o e
                            WHERE e.load_date < l.load_date AND e.business_date <= e.load_date) - 7 AS DATE) AS watermark
               FROM o JOIN (SELECT DISTINCT load_date FROM o) l USING (load_date))
WHERE business_date < watermark
