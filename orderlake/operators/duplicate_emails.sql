-- Email keys (trimmed, lower-case) held by two or more accounts, each account with its latest email.
WITH u AS (SELECT id, email FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC,
                    email DESC NULLS LAST) AS rn FROM user_account) t WHERE rn = 1),
     k AS (SELECT id, nullif(lower(trim(email)), '') AS email_key FROM u)
SELECT email_key, CAST(count(*) AS BIGINT) AS accounts, list(id ORDER BY id) AS ids
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) >= 2
