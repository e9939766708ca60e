-- Payment lines the corrected cleaning removes, with the reason.
SELECT id, order_id, user_id, total, payment, unit, year, month, day,
       CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'missing_total' END AS reason
FROM order_detail
WHERE user_id IS NULL OR total IS NULL
