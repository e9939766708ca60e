-- Per table and load date: rows, distinct ids, id range, and rows at or below the earlier dates' largest id.
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM inventory),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'inventory' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM product),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'product' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM shop_orders),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'shop_orders' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM order_detail),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'order_detail' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM user_account),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'user_account' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT id, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date FROM user_details),
       p AS (SELECT load_date, count(*) AS rows, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
             FROM r GROUP BY load_date),
       m AS (SELECT *, max(max_id) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
  SELECT 'user_details' AS table_name, m.load_date, CAST(m.rows AS BIGINT) AS rows, CAST(m.ids AS BIGINT) AS ids,
         m.min_id, m.max_id,
         CAST((SELECT count(*) FROM r WHERE r.load_date = m.load_date AND r.id <= m.prior) AS BIGINT) AS below_mark
  FROM m)
