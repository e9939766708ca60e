-- NULLs per column of the order and payment tables, with each table's row count.
SELECT 'shop_orders' AS table_name, 'id' AS column_name, CAST(count(*) - count(id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_id' AS column_name, CAST(count(*) - count(product_id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'quantity' AS column_name, CAST(count(*) - count(quantity) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'created_at' AS column_name, CAST(count(*) - count(created_at) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'year' AS column_name, CAST(count(*) - count(year) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'month' AS column_name, CAST(count(*) - count(month) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'day' AS column_name, CAST(count(*) - count(day) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
UNION ALL
SELECT 'order_detail' AS table_name, 'id' AS column_name, CAST(count(*) - count(id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'order_id' AS column_name, CAST(count(*) - count(order_id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'user_id' AS column_name, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'total' AS column_name, CAST(count(*) - count(total) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'payment' AS column_name, CAST(count(*) - count(payment) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'unit' AS column_name, CAST(count(*) - count(unit) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'year' AS column_name, CAST(count(*) - count(year) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'month' AS column_name, CAST(count(*) - count(month) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
UNION ALL
SELECT 'order_detail' AS table_name, 'day' AS column_name, CAST(count(*) - count(day) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM order_detail
