-- Orders missing a quantity or a creation date.
SELECT * FROM shop_orders WHERE quantity IS NULL OR created_at IS NULL
