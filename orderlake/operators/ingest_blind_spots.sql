-- Ids that arrive below the largest earlier id, and ids that come again with new values.
WITH r AS (SELECT 'inventory' AS table_name, id, year || month || day AS l, CAST(row(quantity) AS VARCHAR) AS v FROM inventory
           UNION ALL SELECT 'product' AS table_name, id, year || month || day AS l, CAST(row(model_year, Make, Model, Category, inventory_id, created_at) AS VARCHAR) AS v FROM product
           UNION ALL SELECT 'shop_orders' AS table_name, id, year || month || day AS l, CAST(row(product_id, quantity, created_at) AS VARCHAR) AS v FROM shop_orders
           UNION ALL SELECT 'order_detail' AS table_name, id, year || month || day AS l, CAST(row(order_id, user_id, total, payment, unit) AS VARCHAR) AS v FROM order_detail
           UNION ALL SELECT 'user_account' AS table_name, id, year || month || day AS l, CAST(row(username, firstname, lastname, email) AS VARCHAR) AS v FROM user_account
           UNION ALL SELECT 'user_details' AS table_name, id, year || month || day AS l, CAST(row(user_id, address, city, postcode, country) AS VARCHAR) AS v FROM user_details),
     m AS (SELECT table_name, l, max(max(id)) OVER (PARTITION BY table_name ORDER BY l
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
           FROM r GROUP BY table_name, l),
     f AS (SELECT table_name, id, v, min(l) AS l FROM r GROUP BY ALL),
     i AS (SELECT table_name, id, min(l) AS first FROM r GROUP BY ALL)
SELECT DISTINCT table_name, id, CAST(strptime(l, '%Y%m%d') AS DATE) AS load_date,
       CASE WHEN l = first THEN 'late' ELSE 'changed' END AS kind, mark
FROM f JOIN i USING (table_name, id) JOIN m USING (table_name, l)
WHERE mark IS NOT NULL AND (l > first OR id <= mark)
