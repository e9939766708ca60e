-- Schema and the first five rows by id of the four report tables in the 2023-04-06 load partition.
WITH cols AS (
  SELECT table_name, ordinal_position AS position, column_name || ' ' ||
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS text
  FROM information_schema.columns
  WHERE table_name IN ('shop_orders', 'order_detail', 'product', 'inventory')
    AND column_name NOT IN ('year', 'month', 'day')),
  r_shop_orders AS (SELECT 'shop_orders' AS table_name, 'row' AS kind,
                  CAST(row_number() OVER (ORDER BY id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, created_at NULLS FIRST) AS INTEGER) AS position, coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(CAST(product_id AS VARCHAR), '') || ',' || coalesce(CAST(quantity AS VARCHAR), '') || ',' || coalesce(CAST(created_at AS VARCHAR), '') AS text
           FROM shop_orders WHERE year = '2023' AND month = '04' AND day = '06'
           ORDER BY id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, created_at NULLS FIRST LIMIT 5),
  r_order_detail AS (SELECT 'order_detail' AS table_name, 'row' AS kind,
                  CAST(row_number() OVER (ORDER BY id NULLS FIRST, order_id NULLS FIRST, user_id NULLS FIRST, total NULLS FIRST, payment NULLS FIRST, unit NULLS FIRST) AS INTEGER) AS position, coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(CAST(order_id AS VARCHAR), '') || ',' || coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(total AS VARCHAR), '') || ',' || coalesce(CAST(payment AS VARCHAR), '') || ',' || coalesce(CAST(unit AS VARCHAR), '') AS text
           FROM order_detail WHERE year = '2023' AND month = '04' AND day = '06'
           ORDER BY id NULLS FIRST, order_id NULLS FIRST, user_id NULLS FIRST, total NULLS FIRST, payment NULLS FIRST, unit NULLS FIRST LIMIT 5),
  r_product AS (SELECT 'product' AS table_name, 'row' AS kind,
                  CAST(row_number() OVER (ORDER BY id NULLS FIRST, model_year NULLS FIRST, Make NULLS FIRST, Model NULLS FIRST, Category NULLS FIRST, inventory_id NULLS FIRST, created_at NULLS FIRST) AS INTEGER) AS position, coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(CAST(model_year AS VARCHAR), '') || ',' || coalesce(CAST(Make AS VARCHAR), '') || ',' || coalesce(CAST(Model AS VARCHAR), '') || ',' || coalesce(CAST(Category AS VARCHAR), '') || ',' || coalesce(CAST(inventory_id AS VARCHAR), '') || ',' || coalesce(CAST(created_at AS VARCHAR), '') AS text
           FROM product WHERE year = '2023' AND month = '04' AND day = '06'
           ORDER BY id NULLS FIRST, model_year NULLS FIRST, Make NULLS FIRST, Model NULLS FIRST, Category NULLS FIRST, inventory_id NULLS FIRST, created_at NULLS FIRST LIMIT 5),
  r_inventory AS (SELECT 'inventory' AS table_name, 'row' AS kind,
                  CAST(row_number() OVER (ORDER BY id NULLS FIRST, quantity NULLS FIRST) AS INTEGER) AS position, coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(CAST(quantity AS VARCHAR), '') AS text
           FROM inventory WHERE year = '2023' AND month = '04' AND day = '06'
           ORDER BY id NULLS FIRST, quantity NULLS FIRST LIMIT 5),
  all_rows AS (SELECT * FROM r_shop_orders UNION ALL SELECT * FROM r_order_detail
               UNION ALL SELECT * FROM r_product UNION ALL SELECT * FROM r_inventory)
SELECT table_name, 'column' AS kind, CAST(position AS INTEGER) AS position, text FROM cols
UNION ALL SELECT table_name, kind, position, text FROM all_rows
