-- Products with the stock level of their stock row.
SELECT p.id, p.Make, p.Model, p.Category, p.inventory_id, i.quantity AS inv_quantity
FROM product p JOIN inventory i ON i.id = p.inventory_id
