-- Dollar revenue, distinct orders and lines per buyer, with the account's latest username.
WITH d AS (SELECT DISTINCT id, order_id, user_id, total, payment, unit FROM order_detail
           WHERE user_id IS NOT NULL AND total IS NOT NULL),
     per AS (SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
                    sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS revenue
             FROM d GROUP BY user_id),
     u AS (SELECT id, username FROM (
             SELECT id, username, row_number() OVER (PARTITION BY id
                    ORDER BY year DESC, month DESC, day DESC, username DESC NULLS LAST) AS rn
             FROM user_account) t WHERE rn = 1)
SELECT per.user_id, u.username, CAST(per.orders AS BIGINT) AS orders, CAST(per.lines AS BIGINT) AS lines,
       CAST(per.revenue AS DECIMAL(32, 2)) AS revenue
FROM per LEFT JOIN u ON u.id = per.user_id
