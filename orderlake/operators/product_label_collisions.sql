-- Label triples (exact, non-NULL) shared by two or more distinct product ids.
WITH p AS (SELECT DISTINCT id, Make, Model, Category FROM product
           WHERE Make IS NOT NULL AND Model IS NOT NULL AND Category IS NOT NULL)
SELECT Make, Model, Category, CAST(count(DISTINCT id) AS BIGINT) AS products,
       list(DISTINCT id ORDER BY id) AS ids
FROM p GROUP BY Make, Model, Category HAVING count(DISTINCT id) >= 2
