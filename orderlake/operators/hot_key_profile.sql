-- The five heaviest values (NULL included) of the report's three join-key columns, with shares.
WITH c AS (
  SELECT 'shop_orders.product_id' AS column_name, CAST(product_id AS BIGINT) AS value, count(*) AS rows
  FROM shop_orders GROUP BY 2
  UNION ALL
  SELECT 'order_detail.order_id', CAST(order_id AS BIGINT), count(*) FROM order_detail GROUP BY 2
  UNION ALL
  SELECT 'order_detail.user_id', CAST(user_id AS BIGINT), count(*) FROM order_detail GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value NULLS LAST) AS rank,
             sum(rows) OVER (PARTITION BY column_name) AS all_rows FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(rows AS BIGINT) AS rows,
       CAST(rows AS DOUBLE) / all_rows AS share
FROM r WHERE rank <= 5
