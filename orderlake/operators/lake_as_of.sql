-- Payment lines as they stood after the load of 2023-04-10: earliest row per id up to then.
SELECT id, order_id, user_id, total, payment, unit, year, month, day FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY year, month, day, order_id NULLS FIRST,
           user_id NULLS FIRST, total NULLS FIRST, payment NULLS FIRST, unit NULLS FIRST) AS rn
  FROM order_detail WHERE year || '-' || month || '-' || day <= '2023-04-10') t
WHERE rn = 1
