-- The largest id of each lake table.
SELECT 'inventory' AS table_name, max(id) AS mark FROM inventory
UNION ALL SELECT 'product', max(id) FROM product
UNION ALL SELECT 'shop_orders', max(id) FROM shop_orders
UNION ALL SELECT 'order_detail', max(id) FROM order_detail
UNION ALL SELECT 'user_account', max(id) FROM user_account
UNION ALL SELECT 'user_details', max(id) FROM user_details
