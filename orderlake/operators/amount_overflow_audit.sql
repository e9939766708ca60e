-- VND payment lines whose x40 conversion leaves the 32-bit range, with the wrapped value.
SELECT id, total, total * 40 AS converted,
       CAST(((total * 40 + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS wrapped
FROM order_detail
WHERE unit = 'VND' AND (total * 40 < -2147483648 OR total * 40 > 2147483647)
