-- Payment lines per order as a distribution, plus one row for lines that match no order.
WITH ids AS (SELECT DISTINCT id FROM shop_orders),
     d AS (SELECT DISTINCT * FROM order_detail),
     per AS (SELECT order_id, count(*) AS n FROM d GROUP BY order_id)
SELECT CAST(coalesce(per.n, 0) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders
FROM ids LEFT JOIN per ON per.order_id = ids.id
GROUP BY 1
UNION ALL
SELECT CAST(NULL AS BIGINT) AS lines, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders
FROM per WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM ids)
