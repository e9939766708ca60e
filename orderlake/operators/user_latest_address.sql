-- Each account (latest load wins, ties by username then email) with its highest-id address row.
WITH u AS (SELECT id, username, email FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC,
                    username DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM user_account) t WHERE rn = 1),
     a AS (SELECT user_id, address, city, postcode, country FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC, address DESC NULLS LAST,
                    city DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST) AS rn
             FROM user_details WHERE user_id IS NOT NULL) t WHERE rn = 1)
SELECT u.id AS user_id, u.username, u.email, a.address, a.city, a.postcode, a.country
FROM u LEFT JOIN a ON a.user_id = u.id
