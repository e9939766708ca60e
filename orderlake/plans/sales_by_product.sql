-- Units and stored amounts per product and stock level over all complete orders and their lines.
SELECT o.product_id, p.Make, p.Model, p.Category, i.quantity AS inv_quantity,
       CAST(sum(o.quantity) AS BIGINT) AS Sales,
       CAST(sum(d.total) AS BIGINT) AS Revenue
FROM shop_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN product p ON p.id = o.product_id
JOIN inventory i ON i.id = p.inventory_id
WHERE o.id IS NOT NULL AND o.product_id IS NOT NULL AND o.quantity IS NOT NULL AND o.created_at IS NOT NULL
GROUP BY o.product_id, p.Make, p.Model, p.Category, i.quantity
