-- Payment lines with empty payment and unit text as NULL.
SELECT id, order_id, user_id, total, nullif(payment, '') AS payment, nullif(unit, '') AS unit, year, month, day
FROM order_detail
