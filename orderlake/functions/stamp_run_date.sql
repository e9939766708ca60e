-- Stock rows stamped with 2023-04-10 as their load-date columns.
SELECT id, quantity, '2023' AS year, '04' AS month, '10' AS day FROM inventory
