-- Rows breaking the source DDL per table and rule: key, not-null, unsigned and text length.
SELECT 'inventory' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM inventory
UNION ALL SELECT 'inventory', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM inventory
UNION ALL SELECT 'inventory', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM inventory
UNION ALL
SELECT 'product' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM product
UNION ALL SELECT 'product', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'too_long:model_year', CAST(count(*) FILTER (WHERE length(model_year) > 4) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'too_long:Make', CAST(count(*) FILTER (WHERE length(Make) > 40) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'too_long:Model', CAST(count(*) FILTER (WHERE length(Model) > 40) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'too_long:Category', CAST(count(*) FILTER (WHERE length(Category) > 40) AS BIGINT) FROM product
UNION ALL SELECT 'product', 'too_long:created_at', CAST(count(*) FILTER (WHERE length(created_at) > 20) AS BIGINT) FROM product
UNION ALL
SELECT 'shop_orders' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'too_long:created_at', CAST(count(*) FILTER (WHERE length(created_at) > 20) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'order_detail' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM order_detail
UNION ALL SELECT 'order_detail', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM order_detail
UNION ALL SELECT 'order_detail', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM order_detail
UNION ALL SELECT 'order_detail', 'too_long:payment', CAST(count(*) FILTER (WHERE length(payment) > 20) AS BIGINT) FROM order_detail
UNION ALL SELECT 'order_detail', 'too_long:unit', CAST(count(*) FILTER (WHERE length(unit) > 10) AS BIGINT) FROM order_detail
UNION ALL
SELECT 'user_account' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM user_account
UNION ALL SELECT 'user_account', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM user_account
UNION ALL SELECT 'user_account', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM user_account
UNION ALL SELECT 'user_account', 'too_long:username', CAST(count(*) FILTER (WHERE length(username) > 40) AS BIGINT) FROM user_account
UNION ALL SELECT 'user_account', 'too_long:firstname', CAST(count(*) FILTER (WHERE length(firstname) > 20) AS BIGINT) FROM user_account
UNION ALL SELECT 'user_account', 'too_long:lastname', CAST(count(*) FILTER (WHERE length(lastname) > 20) AS BIGINT) FROM user_account
UNION ALL SELECT 'user_account', 'too_long:email', CAST(count(*) FILTER (WHERE length(email) > 40) AS BIGINT) FROM user_account
UNION ALL
SELECT 'user_details' AS table_name, 'duplicate_id' AS rule, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS violations FROM user_details
UNION ALL SELECT 'user_details', 'null_id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM user_details
UNION ALL SELECT 'user_details', 'non_positive_id', CAST(count(*) FILTER (WHERE id < 1) AS BIGINT) FROM user_details
UNION ALL SELECT 'user_details', 'too_long:address', CAST(count(*) FILTER (WHERE length(address) > 200) AS BIGINT) FROM user_details
UNION ALL SELECT 'user_details', 'too_long:city', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM user_details
UNION ALL SELECT 'user_details', 'too_long:country', CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) FROM user_details
