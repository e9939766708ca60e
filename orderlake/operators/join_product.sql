-- Orders with the labels and stock row of their product.
SELECT o.id, o.product_id, o.quantity, p.Make, p.Model, p.Category, p.inventory_id
FROM shop_orders o JOIN product p ON p.id = o.product_id
