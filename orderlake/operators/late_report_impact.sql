-- What each date's report held when published right after that date's load, and what arrived later.
WITH o AS (SELECT id, product_id, quantity, created_at, min(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS arrived, CASE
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
    END AS d
           FROM shop_orders WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
     l AS (SELECT id, order_id, user_id, total, payment, unit, min(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS arrived,
                  CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2)) AS usd
           FROM order_detail WHERE user_id IS NOT NULL AND total IS NOT NULL GROUP BY ALL),
     k AS (SELECT p.id, min(greatest(make_date(CAST(p.year AS INT), CAST(p.month AS INT), CAST(p.day AS INT)), i.arrived)) AS arrived
           FROM product p JOIN (SELECT id, min(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS arrived FROM inventory GROUP BY id) i ON i.id = p.inventory_id
           GROUP BY p.id),
     state AS (SELECT o.d, o.id, o.product_id, o.quantity, o.created_at, kind, sum(l.usd) AS usd
               FROM o JOIN l ON l.order_id = o.id JOIN k ON k.id = o.product_id
               CROSS JOIN (VALUES ('published'), ('final')) AS s(kind)
               WHERE o.d IS NOT NULL AND (kind = 'final' OR greatest(o.arrived, l.arrived, k.arrived) <= o.d)
               GROUP BY ALL)
SELECT d AS business_date,
       CAST(coalesce(sum(quantity) FILTER (kind = 'published'), 0) AS BIGINT) AS published_units,
       CAST(sum(quantity) FILTER (kind = 'final') - published_units AS BIGINT) AS late_units,
       CAST(coalesce(sum(usd) FILTER (kind = 'published'), 0) AS DECIMAL(32, 2)) AS published_revenue,
       CAST(sum(usd) FILTER (kind = 'final') - published_revenue AS DECIMAL(32, 2)) AS late_revenue
FROM state GROUP BY d
