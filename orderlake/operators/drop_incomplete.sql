-- Payment lines with no NULL in any column.
SELECT * FROM order_detail
WHERE id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL AND total IS NOT NULL
  AND payment IS NOT NULL AND unit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
