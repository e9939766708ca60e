-- Ids stored more than once per table: copies, distinct load dates, distinct contents.
SELECT 'inventory' AS table_name, id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (year, month, day)) AS BIGINT) AS load_dates,
       CAST(count(DISTINCT (quantity,)) AS BIGINT) AS variants
FROM inventory GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product', id, count(*), count(DISTINCT (year, month, day)),
       count(DISTINCT (model_year, Make, Model, Category, inventory_id, created_at))
FROM product GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', id, count(*), count(DISTINCT (year, month, day)),
       count(DISTINCT (product_id, quantity, created_at))
FROM shop_orders GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_detail', id, count(*), count(DISTINCT (year, month, day)),
       count(DISTINCT (order_id, user_id, total, payment, unit))
FROM order_detail GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'user_account', id, count(*), count(DISTINCT (year, month, day)),
       count(DISTINCT (username, firstname, lastname, email))
FROM user_account GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'user_details', id, count(*), count(DISTINCT (year, month, day)),
       count(DISTINCT (user_id, address, city, postcode, country))
FROM user_details GROUP BY id HAVING count(*) > 1
