-- Incomplete orders (NULL quantity or created_at) with the payment lines keyed by their product id.
SELECT o.product_id, o.quantity, o.created_at, d.order_id, d.user_id, d.total, d.payment, d.unit
FROM shop_orders o
LEFT JOIN order_detail d ON d.order_id = o.product_id
WHERE o.quantity IS NULL OR o.created_at IS NULL
