-- References between the six tables that point at nothing.
WITH refs AS (
  SELECT 'product.inventory_id->inventory.id' AS reference, CAST(inventory_id AS BIGINT) AS v,
         CAST(inventory_id AS BIGINT) IN (SELECT id FROM inventory) AS hit FROM product
  UNION ALL SELECT 'shop_orders.product_id->product.id', product_id, product_id IN (SELECT id FROM product) FROM shop_orders
  UNION ALL SELECT 'order_detail.order_id->shop_orders.id', order_id, order_id IN (SELECT id FROM shop_orders) FROM order_detail
  UNION ALL SELECT 'order_detail.user_id->user_account.id', user_id, user_id IN (SELECT id FROM user_account) FROM order_detail
  UNION ALL SELECT 'user_details.user_id->user_account.id', user_id, user_id IN (SELECT id FROM user_account) FROM user_details)
SELECT reference, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS orphans,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_values
FROM refs GROUP BY reference
