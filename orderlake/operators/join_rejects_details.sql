-- Incomplete orders with the payment lines matching their product id, unmatched orders kept.
SELECT o.id, o.product_id, o.quantity, o.created_at, d.id AS d_id, d.order_id AS d_order_id,
       d.user_id AS d_user_id, d.total AS d_total, d.payment AS d_payment, d.unit AS d_unit
FROM shop_orders o LEFT JOIN order_detail d ON d.order_id = o.product_id
WHERE o.quantity IS NULL OR o.created_at IS NULL
