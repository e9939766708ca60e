-- Buyers by the month of their first purchase and the months in which they buy again.
WITH o AS (SELECT id, CASE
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
    END AS d, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS loaded FROM shop_orders),
     b AS (SELECT DISTINCT user_id, date_trunc('month', d)::DATE AS month FROM o JOIN order_detail l ON l.order_id = o.id
           WHERE d <= loaded AND user_id <> 1 AND total IS NOT NULL),
     c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM b),
     n AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_buyers FROM c GROUP BY ALL)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       CAST(any_value(cohort_buyers) AS BIGINT) AS cohort_buyers, CAST(count(*) AS BIGINT) AS active_buyers,
       count(*) / any_value(cohort_buyers) AS retention
FROM c JOIN n USING (cohort_month) GROUP BY cohort_month, month
