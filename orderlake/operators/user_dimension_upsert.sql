-- Accounts loaded up to 2023-04-10 merged with those loaded after: the batch row wins per id.
WITH u AS (SELECT *, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS loaded_on,
                  make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) > DATE '2023-04-10' AS is_batch
           FROM user_account),
     w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY is_batch DESC, loaded_on DESC,
                  username DESC NULLS LAST, email DESC NULLS LAST, firstname DESC NULLS LAST,
                  lastname DESC NULLS LAST) AS rn FROM u)
SELECT id, username, firstname, lastname, email, loaded_on FROM w WHERE rn = 1
