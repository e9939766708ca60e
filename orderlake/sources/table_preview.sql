-- The first five stock rows by id (ties by quantity, NULLs first, then load date).
SELECT * FROM inventory ORDER BY id, quantity NULLS FIRST, year, month, day LIMIT 5
